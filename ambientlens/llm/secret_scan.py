"""Secrets in texts: known forms, and random strings found by how badly they tokenize.

Three patterns find assigned credentials, access-key ids and long hexadecimal runs.
Random strings of any other form show in a byte-pair vocabulary: it has tokens of several
characters for what people write, but few for random characters, so a low number of
characters for each token gives a random string away.  Strings without both letters
and digits, digests of known lengths, UUIDs and identifiers made of readable parts are left out.
A readable name or path before or after a random string does not hide it: the parts of a
long string, and stretches of it, are tested too.
"""

from __future__ import annotations

import base64
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .words import with_id_type

#: Kinds in the order in which spans at one place are listed.
KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_KEYWORDS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_STRING = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_UUID = re.compile(r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")
_DIGEST = re.compile(r"[0-9A-Fa-f]+")
#: Hexadecimal lengths of MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512.
_DIGEST_LENGTHS = {32, 40, 56, 64, 96, 128}
#: A UUID or a digest within a longer string.
_KNOWN = re.compile(rf"(?<![A-Za-z0-9])({_UUID.pattern}|{'|'.join(f'[0-9A-Fa-f]{{{n}}}' for n in sorted(_DIGEST_LENGTHS))})(?![A-Za-z0-9])")
#: The least length of a random string.
_LEAST = 20
_PART = re.compile(rf"[A-Za-z0-9]{{{_LEAST},}}")
#: Short parts of names and paths that mix letters and digits: ``v2``, ``A7``, ``final2b``, ``Http2Client``.
_WORD = "(?:[A-Z]?[a-z]+|[A-Z]+)"
_MIXED = re.compile(rf"(?=.{{1,12}}\Z)[0-9]*{_WORD}?[0-9]*{_WORD}?")
_TIME = re.compile("[0-9]{8}T[0-9]{4,6}Z?")
#: Splits text for a byte-pair vocabulary stored as ranks.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: a base64 token and its rank in each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def _readable(text: str, encode, most_chars_per_token: float) -> bool:
    """Whether all parts of a joined name are words or numbers, as in ``order_line_2024``.

    Up to half of the name may be short mixes of both, as in ``order_line_v2``, if numbers fill the
    other half or its words tokenize better than random letters.
    """
    if not re.search("[_/=+-]", text):
        return False
    parts = [part for part in re.split("[_/=+-]+", text) if part]
    words = [part for part in parts if part.isalpha()]
    mixed = [part for part in parts if not (part.isalpha() or part.isdigit() or _TIME.fullmatch(part))]
    if not mixed:
        return True
    if not all(map(_MIXED.fullmatch, mixed)) or 2 * sum(map(len, mixed)) > len(text):
        return False
    if 2 * sum(len(part) for part in parts if part.isdigit()) >= len(text):
        return True
    return sum(map(len, words)) > most_chars_per_token * sum(len(encode(word)) for word in words)


def is_random(text: str, encode, most_chars_per_token: float) -> bool:
    """Whether a string is neither a known digest nor an identifier, and tokenizes like random characters."""
    if text.isalpha() or not re.search("[A-Za-z]", text) or not re.search("[0-9]", text):
        return False
    if _UUID.fullmatch(text) or (len(text) in _DIGEST_LENGTHS and _DIGEST.fullmatch(text)) or _readable(text, encode, most_chars_per_token):
        return False
    return len(text) / len(encode(text)) <= most_chars_per_token


def random_stretches(text: str, encode, most_chars_per_token: float) -> list[tuple[int, int]]:
    """(start, end) of what is random in a string: all of it, or else its random parts and stretches.

    A part has no separators.  Windows of the least length are tested where no part is random,
    and those that overlap are joined.
    """
    if is_random(text, encode, most_chars_per_token):
        return [(0, len(text))]
    if len(text) == _LEAST or text.isalpha() or _readable(text, encode, most_chars_per_token):
        return []
    found, start = [], 0
    for known in [*_KNOWN.finditer(text), None]:
        end = known.start() if known else len(text)
        parts = [m.span() for m in _PART.finditer(text, start, end) if is_random(m[0], encode, most_chars_per_token)]
        found += parts
        for low, high in zip([start, *(b for _, b in parts)], [*(a for a, _ in parts), end], strict=True):
            joined = []
            for at in range(low, high - _LEAST + 1):
                if is_random(text[at : at + _LEAST], encode, most_chars_per_token):
                    first = joined.pop()[0] if joined and joined[-1][1] >= at else at
                    joined.append((first, at + _LEAST))
            found += joined
        start = known.end() if known else end
    return sorted(found)


def find_secrets(text: str, encode, most_chars_per_token: float) -> list[tuple[int, int, int]]:
    """(start, kind's place in ``KINDS``, end) of every secret, sorted; ends are exclusive."""
    low = text.lower()
    found = []
    if any(word in low for word in _KEYWORDS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    for m in _STRING.finditer(text):
        found += [(m.start() + a, 3, m.start() + b) for a, b in random_stretches(m[0], encode, most_chars_per_token)]
    return sorted(found)


def scan_secrets(
    docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", most_chars_per_token: float = 2.2
) -> DataFrame:
    """(id, spans) for every row: each span has its kind and its start and end in code points.

    Whole texts are searched; NULL and empty ones have no spans.  Matches of one kind
    do not overlap, those of different kinds may.  Repeated rows each give a row; other
    columns are ignored.  The vocabulary is read once and sent to the executors.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(load_ranks(ranks_path))
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches):
        import tiktoken

        encode = tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks.value, special_tokens={}).encode_ordinary
        for batch in batches:
            found = [
                [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in find_secrets(text or "", encode, most_chars_per_token)]
                for text in batch.column(1).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, spans)], [id_col, "spans"])

    span = T.StructType().add("kind", "string").add("start", "integer").add("end", "integer")
    return docs.select(id_col, text_col).mapInArrow(scan, with_id_type(docs, id_col, T.StructField("spans", T.ArrayType(span))))
