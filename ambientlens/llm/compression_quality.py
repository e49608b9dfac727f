"""Text quality from how well zstandard dictionaries of good and bad text compress it.

One dictionary is built from passages labelled good, one from passages labelled bad.
A text is compressed with either, block by block; the difference of the sizes,
normalised by their sum, says which it resembles.  A logistic curve over this and the
text's plain compressibility, fitted on other labelled texts, turns it into a probability.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .words import with_id_type

_LEVEL = 3
#: A text is compressed in blocks, so that it cannot become its own dictionary.
_BLOCK_BYTES = 2000
_PASSAGE_CHARS = 3000
_PIECE_BYTES = 1000


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the weights of the logistic curve."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]


def _compressor(dictionary: bytes):
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=_LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_dict_id=False).compress


def text_features(texts: list[bytes], good: bytes, bad: bytes) -> np.ndarray:
    """For each text: 1, the normalised size difference, the better ratio, and a term for short texts."""
    as_good, as_bad = _compressor(good), _compressor(bad)
    rows = []
    for text in texts:
        blocks = [text[i : i + _BLOCK_BYTES] for i in range(0, max(len(text), 1), _BLOCK_BYTES)]
        x, y = (sum(len(pack(block)) for block in blocks) for pack in (as_good, as_bad))
        rows.append((1.0, 10 * (y - x) / (x + y), 4 * min(x, y) / (len(text) + 20), 10 * (y - x) / (x + y) / math.log(len(text) + 8)))
    return np.array(rows).reshape(-1, 4)


def _probability(features: np.ndarray, weights) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ np.array(weights), -35, 35)))


def _fit_curve(features: np.ndarray, good: np.ndarray, weight: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton's method, with a small ridge penalty."""
    at = np.zeros(features.shape[1])
    for _ in range(50):
        p = _probability(features, at)
        slope = features.T @ (weight * (good - p)) - 0.01 * at
        curve = (features * (weight * p * (1 - p))[:, None]).T @ features + 0.01 * np.eye(len(at))
        step = np.linalg.solve(curve, slope)
        at += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(float(x) for x in at)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample_docs: int = 1500,
    dictionary_bytes: int = 100_000,
) -> QualityModel:
    """Learn from at most ``2 * sample_docs`` documents of each label, drawn by a hash of the id.

    Half of them give the dictionaries, one passage each; the curve is fitted on the whole
    texts of the others, weighted as often as each label occurs among all of ``labels``.
    Labels other than 0 and 1, NULL ids and NULL texts are ignored.  Both labels must occur.
    """
    labels = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(id_col, F.col(label_col).alias("_label"))
    labels = labels.dropDuplicates([id_col])
    counts = {row["_label"]: row["count"] for row in labels.groupBy("_label").count().collect()}
    if len(counts) < 2:
        raise ValueError("documents of both labels are needed")
    drawn = F.xxhash64(F.lit("quality"), id_col)
    chosen = [labels.where(F.col("_label") == c).orderBy(drawn, id_col).limit(2 * sample_docs) for c in (0, 1)]
    sample = chosen[0].union(chosen[1]).withColumn("_shape", drawn.bitwiseAND(F.lit(1)) == 1)
    texts = (
        docs.where(F.col(text_col).isNotNull())
        .select(id_col, F.col(text_col).alias("_text"))
        .join(F.broadcast(sample), id_col)  # at most 4 * sample_docs ids
    )
    start = F.pmod(drawn, F.greatest(F.char_length("_text") - _PASSAGE_CHARS, F.lit(0)) + 1).cast("int") + 1
    passage = F.substring(F.col("_text"), start, F.lit(_PASSAGE_CHARS))
    shaping = texts.where("_shape").select("_label", passage.alias("passage")).orderBy(drawn, id_col).collect()
    dictionaries = {c: _train([row["passage"].encode() for row in shaping if row["_label"] == c], dictionary_bytes) for c in (0, 1)}
    scored = _features(texts.where("NOT _shape").select("_label", "_text"), "_label", "_text", dictionaries[1], dictionaries[0])
    rows = scored.orderBy("_label", "features").collect()
    features = np.array([row["features"] for row in rows]).reshape(-1, 4)
    good = np.array([float(row["_label"]) for row in rows])
    weight = np.array([counts[row["_label"]] for row in rows], dtype=float)
    for c in (0, 1):
        weight[good == c] /= max(1, (good == c).sum())
    return QualityModel(dictionaries[1], dictionaries[0], _fit_curve(features, good, weight * len(rows) / max(weight.sum(), 1e-9)))


def _train(passages: list[bytes], size: int) -> bytes:
    pieces = [text[i : i + _PIECE_BYTES] for text in passages for i in range(0, len(text), _PIECE_BYTES)]
    try:
        return zstandard.train_dictionary(min(size, sum(map(len, pieces)) // 4), pieces).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from: all of it is the dictionary
        return b"".join(pieces)[-size:] or b" " * 8


def _features(docs: DataFrame, id_col: str, text_col: str, good: bytes, bad: bytes) -> DataFrame:
    def measure(batches):
        for batch in batches:
            found = text_features([t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()], good, bad)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.tolist(), pa.list_(pa.float64()))], [id_col, "features"])

    schema = with_id_type(docs, id_col, T.StructField("features", T.ArrayType(T.DoubleType())))
    return docs.select(id_col, text_col).mapInArrow(measure, schema)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) for every row: the probability that its whole text is good.

    Empty texts are scored like any other, and NULL as an empty one.  Repeated rows each
    give a row; other columns are ignored.
    """
    dot = sum(F.get("features", F.lit(i)) * w for i, w in enumerate(model.weights))
    return _features(docs, id_col, text_col, model.good, model.bad).select(id_col, (1 / (1 + F.exp(-dot))).alias("score"))


def keep_good(docs: DataFrame, model: QualityModel, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores at least ``least``."""

    @F.arrow_udf("boolean")
    def good(texts: pa.Array) -> pa.Array:
        found = text_features([t or b"" for t in texts.cast(pa.binary()).to_pylist()], model.good, model.bad)
        return pa.array(_probability(found, model.weights) >= least, pa.bool_())

    return docs.where(good(text_col))
