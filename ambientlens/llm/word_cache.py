"""Token ids of whole texts from the ids of their distinct words.

Byte-pair vocabularies never merge across a single space between two other
characters, so a text's ids are those of its space-separated parts in a row.
Collections repeat most words, and looking a part up is far cheaper than encoding it.
"""

from __future__ import annotations

import ctypes
import itertools
import sys
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: New parts encoded as one text.
_PARTS_TOGETHER = 200
#: Characters of the texts encoded in one go.
_GROUP_CHARS = 4_000_000


class WordCache:
    """Encodes texts by parts.

    ``encode_texts`` gives the ids of whole texts.  New parts are joined to texts of many
    parts and cut apart again where an id begins with a space, which ``begins`` says for every
    id; ``lead`` stands before the first.  Texts with other spacing (at an end, beside another
    blank, or with a ``marker`` that the vocabulary takes for a space) are encoded whole.
    A process starts afresh after ``most_parts`` parts, at about 200 bytes each.
    """

    def __init__(self, encode_texts: Callable, begins: np.ndarray, lead: str, marker: str, dtype: str, most_parts: int):
        self._most_parts = most_parts
        self._encode_texts, self._begins, self._lead, self._marker = encode_texts, begins, lead, marker
        self.dtype = np.dtype(dtype)
        self._known: dict[str, bytes | None] = {}

    def release(self) -> None:
        """Forget all parts, and give back memory that a worker would otherwise hold during other jobs."""
        self._known.clear()
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and (trim := getattr(ctypes.CDLL(None), "malloc_trim", None)):
            trim(0)  # else the C library keeps what lies between blocks still in use

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every text."""
        out, at = [], 0
        while at < len(texts):
            size, end = 0, at
            while end < len(texts) and (end == at or size < _GROUP_CHARS):
                size += len(texts[end])
                end += 1
            out += self._encode_group(texts[at:end])
            at = end
        return out

    def _encode_group(self, texts: list[str]) -> list[np.ndarray]:
        split = pc.split_pattern(pa.array(texts, pa.string()), " ")
        coded = split.values.dictionary_encode()  # each different part once
        parts = coded.dictionary.to_pylist()
        self._learn(parts)
        ids = pa.array(map(self._known.__getitem__, parts), pa.binary(), size=len(parts)).take(coded.indices)
        bounds = split.offsets.to_numpy()
        places = np.frombuffer(ids.buffers()[1], dtype=np.int32)[bounds[0] :]
        data = memoryview(ids.buffers()[2] or b"")
        firsts = [text.partition(" ")[0] for text in texts]
        unknown = np.append(0, np.cumsum(ids.is_null().to_numpy(zero_copy_only=False)))
        starts, ends = bounds[:-1] + 1, bounds[1:]  # the first part has no space before it
        more = ends > starts
        odd = more & (unknown[ends] > unknown[np.minimum(starts, ends)])
        for i in np.flatnonzero(more).tolist():
            first = firsts[i]
            odd[i] |= not first or first[-1].isspace() or self._marker in first
        whole = [text if strange else first for text, first, strange in zip(texts, firsts, odd.tolist(), strict=True)]
        cuts = zip(places[starts].tolist(), places[ends].tolist(), (more & ~odd).tolist(), strict=True)
        joined = (self._pack(start) + data[a:b] if rest else self._pack(start) for start, (a, b, rest) in zip(self._encode_texts(whole), cuts, strict=True))
        return [np.frombuffer(x, dtype=self.dtype) for x in joined]

    def _learn(self, parts: list[str]) -> None:
        """Encode the parts that are new; those that cannot stand alone are known as None."""
        if len(self._known) > self._most_parts:
            self._known.clear()
        new = [part for part in parts if part not in self._known]
        plain = [part for part in new if part and not part[0].isspace() and not part[-1].isspace() and self._marker not in part]
        self._known.update(dict.fromkeys(new))
        self._known.update(zip(plain, self._encode_parts(plain), strict=True))

    def _encode_parts(self, parts: list[str]) -> Iterator[bytes]:
        """The ids of each part, which stands after a space."""
        joined = [self._lead + " ".join(parts[i : i + _PARTS_TOGETHER]) for i in range(0, len(parts), _PARTS_TOGETHER)]
        for ids in map(np.array, self._encode_texts(joined)):
            packed = ids.astype(self.dtype).tobytes()
            cuts = [*(np.flatnonzero(self._begins[ids]) * self.dtype.itemsize).tolist(), len(packed)]
            yield from (packed[start:end] for start, end in itertools.pairwise(cuts))

    def _pack(self, ids) -> bytes:
        return array(self.dtype.char, ids).tobytes()
