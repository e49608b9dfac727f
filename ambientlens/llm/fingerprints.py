"""Document fingerprints that add up: a homomorphic hash of the multiset of paragraphs.

Every paragraph is hashed to a wide vector and a document's fingerprint is their sum,
each part modulo a power of two.  The order of paragraphs does not matter, and one can be
inserted or deleted by adding or subtracting its vector.  The vector has two parts:

*   four 64-bit lanes of a cryptographic digest, which make different multisets differ;
*   128 signed 32-bit lanes that count pairs of neighbouring words, each in the lane and
    with the sign its hash says, so the angle between two fingerprints estimates how much
    of their wording documents share.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .words import hashed_words, mix, with_id_type

_LANES = 128
_START = np.uint64(0x5DEECE66D)


def fingerprints(texts: list[bytes]) -> np.ndarray:
    """One row of bytes for each text: 32 of the digest lanes, then 512 of the wording lanes."""
    out = np.zeros((len(texts), 32 + 4 * _LANES), dtype=np.uint8)
    for i, (text, (words, starts, _)) in enumerate(zip(texts, hashed_words(texts), strict=True)):
        paragraphs = [part for part in text.split(b"\n") if part]
        digests = b"".join(hashlib.blake2b(part, digest_size=32).digest() for part in paragraphs)
        out[i, :32] = np.frombuffer(digests, "<u8").reshape(-1, 4).sum(axis=0, dtype=np.uint64).view(np.uint8)
        if len(words):
            ends = np.cumsum([len(part) + 1 for part in text.split(b"\n")])
            first = np.flatnonzero(np.diff(np.searchsorted(ends, starts, "right"), prepend=-1))
            before = np.concatenate([[_START], words[:-1]])
            before[first] = _START
            pairs = mix(mix(before) + words)
            signs = 1.0 - 2.0 * (pairs >> np.uint64(63)).astype(np.float64)
            counts = np.bincount((pairs & np.uint64(_LANES - 1)).astype(np.int64), signs, _LANES)
            out[i, 32:] = counts.astype(np.int64).astype("<u4").view(np.uint8)
    return out


def _lanes(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    prints = np.ascontiguousarray(prints)
    return prints[:, :32].copy().view("<u8"), prints[:, 32:].copy().view("<u4")


def insert(prints: np.ndarray, more: np.ndarray) -> np.ndarray:
    """Fingerprints of documents after the paragraphs behind ``more`` are added, row by row."""
    return np.concatenate([(a + b).view(np.uint8) for a, b in zip(_lanes(prints), _lanes(more), strict=True)], axis=1)


def delete(prints: np.ndarray, less: np.ndarray) -> np.ndarray:
    """Fingerprints of documents after the paragraphs behind ``less`` are taken out, row by row."""
    return np.concatenate([(a - b).view(np.uint8) for a, b in zip(_lanes(prints), _lanes(less), strict=True)], axis=1)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """From 0 to 1, row by row: 1 for equal fingerprints, else the cosine of the wording lanes, 0 if negative."""
    x, y = (_lanes(side)[1].view("<i4").astype(np.float64) for side in (a, b))
    norms = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    cosine = np.divide((x * y).sum(axis=1), norms, out=np.zeros(len(x)), where=norms > 0)
    return np.where((a == b).all(axis=1), 1.0, np.clip(cosine, 0.0, 1.0))


def document_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint) for every row, as 544 bytes.

    Paragraphs are lines, empty ones do not count, and NULL counts as an empty text, whose
    fingerprint is all zero.  Equal texts have equal fingerprints, and so have texts with
    the same paragraphs in another order.  Other columns are ignored.
    """

    def hash_texts(batches):
        for batch in batches:
            prints = fingerprints([t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()])
            column = pa.array([row.tobytes() for row in prints], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), column], [id_col, "fingerprint"])

    schema = with_id_type(docs, id_col, T.StructField("fingerprint", T.BinaryType()))
    return docs.select(id_col, text_col).mapInArrow(hash_texts, schema)
