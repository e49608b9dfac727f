"""Words of many texts as arrays of 64-bit hashes, computed on whole byte buffers.

Texts are UTF-8 bytes.  Separators are ASCII bytes, so a multi-byte character
is never cut, and only the letters A-Z are lower-cased.  A word's hash depends on
its bytes and their places in the word; it is the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: Blanks between words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = b" \t\n\x0b\x0c\r"
#: Bytes hashed in one go; bounds the temporary arrays unless one text is longer.
_SLICE_BYTES = 1 << 18

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit integers (the splitmix64 finaliser)."""
    x = values + np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _slices(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > _SLICE_BYTES:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def hashed_words(texts: Iterable[bytes], blanks: bytes = BLANKS) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each text, its words' hashes, and the byte offsets where they start and end."""
    is_blank = np.zeros(256, dtype=bool)
    is_blank[list(blanks)] = True
    for group in _slices(texts):
        buffer = np.frombuffer(blanks[:1].join(group), dtype=np.uint8)
        begins = np.cumsum([0] + [len(text) + 1 for text in group])
        at = np.flatnonzero(~is_blank[buffer])
        if not len(at):
            none = np.zeros(0, dtype=np.int64)
            yield from ((none.astype(np.uint64), none, none) for _ in group)
            continue
        first = np.concatenate([[0], np.flatnonzero(np.diff(at) != 1) + 1])
        lengths = np.diff(np.append(first, len(at)))
        starts = at[first]
        place = (at - np.repeat(starts, lengths)).astype(np.uint64)
        letters = mix(_LOWER[buffer[at]].astype(np.uint64) | (place << np.uint64(8)))
        hashes = mix(np.add.reduceat(letters, first))
        bounds = np.searchsorted(starts, begins)
        for i in range(len(group)):
            words = slice(bounds[i], bounds[i + 1])
            yield hashes[words], starts[words] - begins[i], starts[words] - begins[i] + lengths[words]


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words; a shorter text is one run, an empty one none."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    runs = mix(words[:count] ^ np.uint64(size))
    for j in range(1, size):
        runs = mix(runs + words[j : count + j])
    return runs


def as_bytes(column) -> list[bytes]:
    """An Arrow string column as UTF-8 byte strings, NULL as an empty one."""
    import pyarrow as pa

    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def with_id_type(docs, id_col: str, *fields):
    """A schema of the id column as ``docs`` has it, and more fields."""
    from pyspark.sql.types import StructField, StructType

    return StructType([StructField(id_col, docs.schema[id_col].dataType), *fields])
