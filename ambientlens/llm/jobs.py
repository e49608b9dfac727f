"""The operators applied to the tables of a folder: ``documents``, ``labels`` and ``benchmark``.

Every function takes the session and the folder, and returns one row for each document
unless it says otherwise.  Vocabularies are read from the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from . import compression_quality, decontaminate, filter_audit, fingerprints, jaccard_join, line_dedup, merkle_manifest
from . import neighbours, secret_scan, sentencepiece_codec, sharding, simhash_index, suffix_dedup, token_files

_SHARDS = 16


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def vocabulary(name: str) -> str:
    """Path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents_without_repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """All documents, without chunks of lines that an earlier document or place has."""
    return line_dedup.drop_repeated_passages(_table(spark, location, "documents"))


def secret_spans(spark: SparkSession, location: str) -> DataFrame:
    """Secrets in each document: counts of the three known forms, their digest, and all spans as text."""
    found = secret_scan.scan_secrets(_table(spark, location, "documents"), vocabulary("byte_bpe_50k.tiktoken"))
    known = F.filter("spans", lambda span: span["kind"] != "random")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform("spans", lambda span: span["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in secret_scan.KINDS]
    return found.select("doc_id", *counts[:3], F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"), counts[3])


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """How many of each document's words stand in passages of benchmark items, and whether that is too many."""
    found = decontaminate.benchmark_overlap(_table(spark, location, "documents"), _table(spark, location, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def edited_document_fingerprints(spark: SparkSession, location: str) -> DataFrame:
    """Fingerprints of each document, and of an edit of it that ends like the next document begins.

    The last third of the text is replaced by as much of the start of the document with the next
    smaller id.  ``near_edited`` and ``near_next`` are the document's likeness to either text.
    """

    def compare(ids, texts, following):
        thirds = [len(text) // 3 for text in texts]
        edited = [text[: len(text) - k] + after[:k] for text, after, k in zip(texts, following, thirds, strict=True)]
        encoded = [text.encode() for text in edited]
        # The next text is nearly always that of the next row, so most fingerprints serve twice.
        known = list(dict.fromkeys(texts + following))
        row = {text: i for i, text in enumerate(known)}
        prints = fingerprints.fingerprints([text.encode() for text in known])
        own, after = (prints[[row[text] for text in side]] for side in (texts, following))
        changed = fingerprints.fingerprints(encoded)
        columns = [
            ids, pa.array([len(text) for text in texts], pa.int64()), pa.array([hashlib.sha256(text).hexdigest() for text in encoded]),
            pa.array([row.tobytes().hex() for row in own]), pa.array([row.tobytes().hex() for row in changed]),
            pa.array(fingerprints.likeness(own, changed)), pa.array(fingerprints.likeness(own, after)),
        ]
        return pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    names = [field.split()[0] for field in schema.split(", ")]
    return neighbours.map_with_next(_table(spark, location, "documents"), "doc_id", "text", compare, schema)


def near_duplicate_components(spark: SparkSession, location: str) -> DataFrame:
    """The near-duplicate component of each document: 85 % of distinct four-word shingles in common."""
    docs = _table(spark, location, "documents")
    found = jaccard_join.jaccard_components(docs, shingle_words=4, share=(85, 100))
    return found.select("doc_id", "n_shingles", "component_id")


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """Passages of at least 50 words that also stand elsewhere, one row each."""
    return suffix_dedup.repeated_passages(_table(spark, location, "documents"))


def document_shards(spark: SparkSession, location: str) -> DataFrame:
    """Each document's shard of 16 by its id, its place there, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, location, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.rendezvous_shard(F.col("doc_id"), [1.0] * _SHARDS).alias("shard"),
        sharding.rendezvous_shard(F.col("doc_id"), [1.0] * (_SHARDS + 1)).alias("grown_shard"),
    )
    numbered = sharding.with_slots(rows, "shard", ["doc_id", "text_crc32"])
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def _learn_from(rows: DataFrame) -> DataFrame:
    return rows.where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 != 1)


def quality_model(spark: SparkSession, location: str) -> compression_quality.QualityModel:
    """The model learned from the labels that are not held out."""
    labels = _learn_from(_table(spark, location, "labels"))
    return compression_quality.fit_quality_model(_table(spark, location, "documents"), labels)


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """The probability that each document is of good quality, learned from two thirds of the labels."""
    scored = compression_quality.score_quality(_table(spark, location, "documents"), quality_model(spark, location))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_token_ids(spark: SparkSession, location: str) -> DataFrame:
    """Write all documents' token ids as Arrow files and report each document as read back from them."""
    docs = _table(spark, location, "documents")
    folder = work_dir(spark, "token_files")
    with open(vocabulary("byte_bpe_50k.json"), encoding="utf-8") as definition:
        files = token_files.write_token_files(docs, definition.read(), folder, special_tokens=True)
    found = token_files.read_token_files(spark, folder, files, docs.schema["doc_id"].dataType)
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def sentencepiece_ids(spark: SparkSession, location: str) -> DataFrame:
    """Each document's SentencePiece ids, and whether they decode to the document's text."""
    return sentencepiece_codec.encode_texts(
        _table(spark, location, "documents"), vocabulary("piece_bpe_32k.model"), round_trip=True
    )


def filter_interactions(spark: SparkSession, location: str) -> DataFrame:
    """What five text filters remove in every order, by language, and which good and toxic documents that costs.

    A: under 200 words; B: fewer than half of the words distinct; C: over 3 % of characters in
    A-Z; D: one of the characters ``#$%&*|``; E: a copy of a document with a smaller id.
    """
    text = F.coalesce("text", F.lit(""))
    # Blanks at the ends would give an empty first or last word.
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    docs = _table(spark, location, "documents").select("doc_id", "lang", text.alias("text"), words.alias("words"))
    facts = docs.select(
        "doc_id", "lang", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"), F.size("words").alias("words"),
        F.size(F.array_distinct("words")).alias("distinct_words"), F.char_length("text").alias("chars"),
        F.char_length(F.regexp_replace("text", "[^A-Z]+", "")).alias("capitals"), F.col("text").rlike(r"[#$%&*|]").alias("symbols"),
    )
    marks = _table(spark, location, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    facts = filter_audit.mark_later_copies(facts, "doc_id", "digest").join(marks, "doc_id", "left")
    failures = {
        "A": F.col("words") < 200,
        "B": 100 * F.col("distinct_words") < 50 * F.col("words"),
        "C": 100 * F.col("capitals") > 3 * F.col("chars"),
        "D": F.col("symbols"),
        "E": F.col("later_copy"),
    }
    lost = {"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1}
    return filter_audit.audit_filters(facts, F.col("lang"), failures, lost)


def document_manifest(spark: SparkSession, location: str) -> DataFrame:
    """The Merkle proof of each document, and whether it still holds once half of the texts lose their line breaks."""

    def leaf(text: Column) -> Column:
        return merkle_manifest.record_digest([F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text])

    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    tampered = F.when(changed, leaf(F.translate("text", "\n", "")))
    manifest = merkle_manifest.merkle_manifest(_table(spark, location, "documents"), leaf(F.col("text")), carry={"tampered": tampered})
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["left"], step["right"])), "")
    folded = manifest.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"),
        merkle_manifest.fold(F.coalesce("tampered", "leaf"), F.col("proof")).alias("folded_root"),
    )
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))


def similar_fingerprints(spark: SparkSession, location: str) -> DataFrame:
    """The SimHash of each document over three-word runs, and its group of at most three differing bits."""
    return simhash_index.simhash_components(_table(spark, location, "documents"))
