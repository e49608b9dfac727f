"""Operators that treat each document by itself, and the files of token ids."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from ambientlens.llm import fingerprints, jobs, secret_scan, sentencepiece_codec, sharding, token_files
from ambientlens.llm.compression_quality import fit_quality_model, keep_good, score_quality
from ambientlens.llm.neighbours import map_with_next
from conftest import sf_dir
from document_tables import docs  # a fixture

TEXTS = [
    "It's a plain text, with  two spaces.\nAnd a line\n\n of it.", " leading", "trailing ", "a\n b\tc \n", "Ünï 漢字 🙂", "<|endoftext|> <s>", "x" * 5000,
    "word " * 4000, None, "", " ",
]
ROWS = [*enumerate(TEXTS), (3, TEXTS[3]), (None, "no id")]


def test_secrets_by_kind(docs):
    # Made-up credentials: none of them ever gave access to anything.
    key, code = "AKIA" + "Q7RZ" * 4, "9f" * 14
    text = f"é password = '{'ab1' * 3}' {key} {code} token=abc zK9qW2xRt7LmPv4BnC8sYd order_line_2024_total_amount {'0a' * 32}"
    found = {r.doc_id: r.spans for r in secret_scan.scan_secrets(docs([(1, text), (2, None), (3, "")], extra="spans"), jobs.vocabulary("byte_bpe_50k.tiktoken")).collect()}
    assert found[2] == [] and found[3] == []
    got = [(s.kind, text[s.start : s.end]) for s in found[1]]
    assert ("assign", "password = '" + "ab1" * 3) in got and ("access", key) in got
    assert [value for kind, value in got if kind == "hex"] == [code, "0a" * 32]
    assert "zK9qW2xRt7LmPv4BnC8sYd" in [value for kind, value in got if kind == "random"]
    assert not any("order_line" in value or (kind == "random" and value == "0a" * 32) for kind, value in got)


@pytest.fixture(scope="module")
def encode():
    ranks = secret_scan.load_ranks(jobs.vocabulary("byte_bpe_50k.tiktoken"))
    return tiktoken.Encoding("ranks", pat_str=secret_scan._SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def test_ordinary_identifiers_are_not_random(encode):
    names = """order-20240115-000123-A7 com/example/app/v2/UserAccountService src/main/java/com/example/api3/Http2Client
        20240115T103030Z_export_file_v3_final2b backup_2024-01-15T10_daily_v12 invoice/2024/Q3/INV-0012345-B2
        node_modules/react-dom/dist18/index2 python3_requests_cache_v2 projects/region-us-east-1b/instance-0042
        SKU-99812-XL2-2024-000017 3f2b8c1e-9d4a-4c6b-8e7f-0a1b2c3d4e5f""".split()
    assert {name: found for name in names if (found := secret_scan.random_stretches(name, encode, 2.2))} == {}


def test_random_strings_with_separators_are_still_found(encode):
    # Made-up random strings: none of them ever gave access to anything.
    draw = random.Random(11)
    signs = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"
    secrets = ["".join(draw.choices(signs, k=32)) for _ in range(2000)]
    secrets += ["-".join("".join(draw.choices(signs[:26] + signs[52:62], k=5)) for _ in range(5)) for _ in range(2000)]  # as licence keys
    found = sum(bool(secret_scan.random_stretches(secret, encode, 2.2)) for secret in secrets)
    assert found >= 0.99 * len(secrets)


def test_readable_names_do_not_hide_random_strings(docs):
    # Made-up random strings: none of them ever gave access to anything.
    draw = random.Random(5)
    names = ["production_database_connection_", "https-config/production/database/connection/", "productionDatabaseConnection"]
    signs = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    # A digit in the middle, as strings of letters alone are never reported.
    secrets = ["".join([*draw.choices(signs, k=10), "7", *draw.choices(signs, k=9 + 4 * (i % 3))]) for i in range(60)]
    rows = [(i, f"see {names[i // 3 % 3]}{secret} there") for i, secret in enumerate(secrets)]
    rows += [(100, f"{names[1] * 3}{'0a' * 20}/readable_name_of_a_file"), (101, "production_database_connection_2024_settings")]
    found = {r.doc_id: r.spans for r in secret_scan.scan_secrets(docs(rows), jobs.vocabulary("byte_bpe_50k.tiktoken")).collect()}
    texts = dict(rows)
    for i, secret in enumerate(secrets):
        start = texts[i].index(secret)
        assert any(s.kind == "random" and s.start < start + 20 and s.end >= start + 20 for s in found[i]), texts[i]
    assert not any(s.kind == "random" for i in (100, 101) for s in found[i])


def test_fingerprints_add_up(docs):
    a, b, both, swapped, none = fingerprints.fingerprints([b"one two\nthree", b"four five six", b"one two\nthree\nfour five six", b"four five six\n\nthree\none two", b""])
    rows = [x[None, :] for x in (a, b, both, swapped, none)]
    assert (fingerprints.insert(rows[0], rows[1]) == rows[2]).all() and (rows[2] == rows[3]).all()
    assert (fingerprints.delete(rows[2], rows[1]) == rows[0]).all() and not none.any()
    found = fingerprints.document_fingerprints(docs(ROWS, extra="fingerprint")).collect()
    assert len(found) == len(ROWS)
    by_text = {}
    for r in found:
        by_text.setdefault(dict(ROWS)[r.doc_id] or "", set()).add(bytes(r.fingerprint))
    assert all(len(prints) == 1 for prints in by_text.values())
    assert len(set.union(*by_text.values())) == len(by_text)


def test_likeness_follows_shared_wording():
    draw = random.Random(5)
    words = [f"w{draw.randrange(9999)}" for _ in range(900)]
    texts = [" ".join(words[:300]), " ".join(words[:200] + words[300:400]), " ".join(words[400:700])]
    own, edited, other = (x[None, :] for x in fingerprints.fingerprints([t.encode() for t in texts]))
    assert fingerprints.likeness(own, own)[0] == 1
    assert fingerprints.likeness(own, edited)[0] > 0.45 > 0.3 > fingerprints.likeness(own, other)[0]


def test_every_row_meets_the_next(docs):
    rows = [(i * 7 % 101, f"text {i}") for i in range(101)]

    def pair(ids, texts, following):
        return pa.RecordBatch.from_arrays([ids, pa.array(texts), pa.array(following)], ["doc_id", "text", "next"])

    schema = "doc_id long, text string, next string"
    found = {r.doc_id: (r.text, r.next) for r in map_with_next(docs(rows), "doc_id", "text", pair, schema).collect()}
    texts = dict(rows)
    assert found == {i: (texts[i], texts[(i - 1) % 101]) for i in range(101)}
    assert [r.next for r in map_with_next(docs([(1, "alone")]), "doc_id", "text", pair, schema).collect()] == ["alone"]
    odd = map_with_next(docs([(None, None), (None, "b"), (4, "c"), (4, "c")]), "doc_id", "text", pair, schema).collect()
    assert Counter(r.text for r in odd) == Counter(r.next for r in odd) == Counter(["", "b", "c", "c"])
    unnamed = map_with_next(docs([(None, "a"), (None, "b")]), "doc_id", "text", pair, schema).collect()
    assert {(r.text, r.next) for r in unnamed} == {("a", "b"), ("b", "a")}
    assert map_with_next(docs([]), "doc_id", "text", pair, schema).collect() == []


def test_a_new_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(20_000)
    rows = keys.select("id", sharding.rendezvous_shard(F.col("id"), [1, 1, 2]).alias("old"), sharding.rendezvous_shard(F.col("id"), [1, 1, 2, 1]).alias("new")).collect()
    assert all(r.new in (r.old, 3) for r in rows)
    sizes = Counter(r.old for r in rows)
    assert abs(sizes[2] - 10_000) < 400 and abs(sizes[0] - 5_000) < 300
    assert abs(sum(r.new == 3 for r in rows) - 4_000) < 300


def test_slots_are_gapless(docs, monkeypatch):
    monkeypatch.setattr(sharding, "_ROWS_PER_GROUP", 3)
    table = docs(ROWS * 3).withColumn("shard", sharding.rendezvous_shard(F.col("doc_id"), [1, 1]))
    slots = {}
    for r in sharding.with_slots(table, "shard", ["doc_id", "text"]).collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert sum(map(len, slots.values())) == 3 * len(ROWS)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_written_shards_hold_every_row(docs, spark, scratch):
    sharding.write_shards(docs(ROWS), "doc_id", [1, 2], f"{scratch}/shards")
    assert spark.read.parquet(f"{scratch}/shards").count() == len(ROWS)


def test_quality_on_held_out_documents(spark):
    found = jobs.document_quality(spark, sf_dir("sf0.1"))
    labels = spark.read.parquet(f"{sf_dir('sf0.1')}/labels.parquet")
    rows = found.where("held_out").join(labels, "doc_id").where("quality IS NOT NULL").collect()
    for label in (0, 1):
        own = [r for r in rows if r.quality == label]
        assert sum(r.predicted == label for r in own) / len(own) > 0.85
    assert all(0 <= r.score <= 1 for r in rows)


def test_quality_of_odd_texts(docs, spark):
    good = [(i, " ".join(random.Random(i).choices("the plain words of a quiet text that people wrote down".split(), k=200))) for i in range(40)]
    bad = [(100 + i, " ".join(random.Random(i).choices("&&& $$$ ### buy!! now!! %%%".split(), k=200))) for i in range(40)]
    labels = spark.createDataFrame([(i, int(i < 100)) for i, _ in good + bad] + [(None, 1), (7, None)], "doc_id long, quality int")
    table = docs(good + bad + [(500 + i, t) for i, t in enumerate(TEXTS)])
    model = fit_quality_model(table, labels)
    scores = {r.doc_id: r.score for r in score_quality(table, model).collect()}
    assert all(scores[i] > 0.5 for i, _ in good) and all(scores[i] < 0.5 for i, _ in bad)
    assert all(0 <= score <= 1 for score in scores.values())
    assert {r.doc_id for r in keep_good(table, model).collect()} == {i for i, score in scores.items() if score >= 0.5}
    with pytest.raises(ValueError, match="both labels"):
        fit_quality_model(table, labels.where("quality = 1"))


def test_token_files_hold_every_document_in_order(docs, spark, scratch):
    with open(jobs.vocabulary("byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    table = docs(ROWS, extra="start")
    files = token_files.write_token_files(table, definition, f"{scratch}/ids", sequence_length=64)
    found = sorted(token_files.read_token_files(spark, f"{scratch}/ids", files, table.schema["doc_id"].dataType).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, 0, 1, 2, 3, 3, 4, 5, 6, 7, 8, 9, 10]
    tokenizer, start = token_files.load_tokenizer(definition), 0
    for r in found:
        ids = np.frombuffer(r.ids, "<u4")
        text = dict(ROWS)[r.doc_id] or ""
        assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 0] and r.start == start
        start += len(ids)
    parts = [f for f in os.listdir(f"{scratch}/ids") if f.endswith("tokens.arrow")]
    with pa.memory_map(f"{scratch}/ids/{parts[0]}") as source:
        batch = pa.ipc.open_file(source).get_batch(0)
        assert batch.schema.field("ids").type.list_size == 64 and batch.schema.field("mask").type.list_size == 64
    assert token_files.write_token_files(docs([]), definition, f"{scratch}/none").collect() == []


@pytest.mark.parametrize("special_tokens", [False, True])
def test_cached_ids_equal_those_of_whole_texts(special_tokens):
    with open(jobs.vocabulary("byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    draw = random.Random(2)
    pieces = ["word", "Ünï", "12", "it's", "", " ", "\n", "a\nb", "\t", "<|endoftext|>", "x<|endoftext|>y", "...", "日本", "\u2003", "Ġ"]
    texts = ["", " ", "<|endoftext|>"] + [" ".join(draw.choices(pieces, k=draw.randrange(1, 9))) for _ in range(3000)]
    tokenizer = token_files.load_tokenizer(definition, special_tokens)
    cache = token_files.byte_level_cache(definition, special_tokens)
    for _ in range(2):  # the second time all words are known
        for text, ids in zip(texts, cache.encode(texts), strict=True):
            assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)
    assert (50256 in cache.encode(["<|endoftext|>"])[0].tolist()) == special_tokens


def test_sentencepiece_parity_and_round_trip(docs):
    import sentencepiece

    path = jobs.vocabulary("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    found = sentencepiece_codec.encode_texts(docs(ROWS, extra="ids"), path, round_trip=True)
    rows = found.collect()
    assert len(rows) == len(ROWS)
    for r in rows:
        text = dict(ROWS)[r.doc_id] or ""
        assert r.ids == library.encode(text) and r.n_tokens == len(r.ids) and r.round_trip
    back = {r.doc_id: r.text for r in sentencepiece_codec.decode_ids(found, path).collect()}
    assert back == {i: text or "" for i, text in ROWS}


def test_unigram_models_are_rebuilt():
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    for piece, score, kind in [("<unk>", 0, 2), ("▁", -3, 1), ("a", -4, 1), ("b", -4.5, 1), ("ab", -5, 1), ("▁ab", -6, 1), ("ba", -5.5, 1), *((f"<0x{i:02X}>", 0, 6) for i in range(256))]:
        model.pieces.add(piece=piece, score=score, type=kind)
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = 1, True
    model.normalizer_spec.add_dummy_prefix, model.normalizer_spec.remove_extra_whitespaces = True, True
    data = model.SerializeToString()
    texts = ["ab  abba é", "", "b a", " bab "]
    assert [x.tolist() for x in sentencepiece_codec.load_codec(data).encode(texts)] == SentencePieceProcessor(model_proto=data).encode(texts)


def test_secret_report_counts_known_forms(spark):
    location = sf_dir("sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{location}/documents.parquet").collect()}
    for r in jobs.secret_spans(spark, location).collect():
        runs = [m for m in re.findall("[0-9a-f]+", texts[r.doc_id]) if len(m) >= 24]
        assert r.n_hex == len(runs)


def test_shard_report_measures_bytes(spark):
    location = sf_dir("sf0.001")
    texts = {r.doc_id: r.text.encode() for r in spark.read.parquet(f"{location}/documents.parquet").collect()}
    rows = jobs.document_shards(spark, location).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len(t) + 1, zlib.crc32(t)) for i, t in texts.items()}
    assert all(r.grown_shard in (r.shard, 16) for r in rows)
