"""From raw documents to token ids: the language-model operators one after another.

Every stage takes ``(spark, docs, location)`` and returns a DataFrame; ``run`` writes each
result as Parquet to the shared working folder, where the next stage reads it.  All but
the last stage return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambientlens.llm import compression_quality, decontaminate, jaccard_join, jobs, line_dedup, sentencepiece_codec
from ambientlens.llm.arrow_batches import small_batches
from ambientlens.session import work_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that the quality model, learned from the folder's labels, does not reject."""
    return compression_quality.keep_good(docs, jobs.quality_model(spark, location))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents without passages that an earlier one has; one that has nothing else goes."""
    cut = line_dedup.drop_repeated_passages(docs)
    left = cut.where((F.col("removed_lines") == 0) | (F.trim("text") != ""))
    length = F.when(F.col("removed_lines") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", length).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return jaccard_join.one_per_component(docs, jaccard_join.jaccard_components(docs))


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents of which less than a twentieth stands in passages of benchmark items."""
    benchmark = spark.read.parquet(f"{location.rstrip('/')}/benchmark.parquet")
    return decontaminate.drop_contaminated(docs, benchmark)


def encode_documents(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """The SentencePiece ids of every document that is left.

    They are stored at once, because the limit on batches holds only for jobs that run inside it.
    """
    folder = work_dir(spark, "encoded_documents")
    with small_batches(spark, "2m"):
        sentencepiece_codec.encode_texts(docs, jobs.vocabulary("piece_bpe_32k.model"), round_trip=True).write.parquet(folder)
    return spark.read.parquet(folder)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", cut_repeated_passages),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated_documents),
    ("SentencePiece encoding", encode_documents),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder and return the last result."""
    folder = work_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{location.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, location).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
