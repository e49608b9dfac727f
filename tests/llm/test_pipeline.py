"""The corpus pipeline from end to end."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import corpus_pipeline
import pyarrow as pa
from conftest import sf_dir
from pyspark.sql import functions as F


def test_what_is_left_is_whole_distinct_and_clean(spark):
    location = sf_dir("sf0.001")
    docs = spark.read.parquet(f"{location}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = spark.createDataFrame(stage(spark, docs, location).collect(), docs.schema)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
        assert kept.join(docs, "doc_id", "left_anti").isEmpty()
        docs = kept
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert len(set(texts.values())) == len(texts)
    found = corpus_pipeline.run(spark, location).collect()
    assert {r.doc_id for r in found} == set(texts) and all(r.round_trip for r in found)


def test_texts_are_encoded_in_small_batches(spark, monkeypatch):
    def batch_sizes(docs, *_, **__):
        def measure(batches):
            for batch in batches:
                yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

        return docs.mapInArrow(measure, "size long")

    monkeypatch.setattr(corpus_pipeline.sentencepiece_codec, "encode_texts", batch_sizes)
    docs = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("word "), 1000).alias("text"))
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    sizes = [row["size"] for row in corpus_pipeline.encode_documents(spark, docs, "").collect()]
    assert sum(sizes) >= 15_000_000 and max(sizes) < 4_000_000
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before


_RELEASE = """
import re
import numpy as np
from ambientlens.llm.word_cache import WordCache

def held():
    with open("/proc/self/smaps_rollup") as file:
        return int(re.search(r"Anonymous:\\s+(\\d+)", file.read())[1]) / 1024

def encode(texts):
    return [[1] * (text.count(" ") + 1) for text in texts]

cache = WordCache(encode, np.array([False, True]), "", "_", "<u4", 1_000_000)
start = held()
for i in range(0, 100_000, 1000):
    cache.encode([" ".join(f"{j:0600d}" for j in range(i, i + 1000))])
in_use = list(cache._known)[::100]  # a few blocks all over the memory stay in use
full = held()
cache.release()
print(full - start, held() - start)
"""


def test_a_released_word_cache_gives_its_memory_back():
    repo = Path(corpus_pipeline.__file__).parent
    run = subprocess.run([sys.executable, "-c", _RELEASE], cwd=repo, capture_output=True, text=True, check=True)
    full, left = map(float, run.stdout.split())
    assert full > 50 and left < full / 2
