"""Token ids of a collection as Arrow files of equal-length sequences.

Documents are encoded in the order of their ids, each followed by an end id, and
packed one after another into sequences of a fixed length.  Every file is in Arrow's
random-access file format and holds batches of two fixed-size-list columns, ``ids`` and
``mask`` (false after the last document of a file), so any sequence can be
mapped from disk without copying.  A second file beside it says where each document lies.

A task writes under a name of its own and renames the finished file, so a repeated
task leaves one whole file.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .arrow_batches import small_batches
from .word_cache import WordCache

_SEQUENCES_PER_BATCH = 512
#: How byte-level vocabularies write a space.
_SPACE = "Ġ"
_CACHE: dict[tuple, WordCache] = {}


def load_tokenizer(definition: str, special_tokens: bool = False):
    """A tokenizer of the ``tokenizers`` library.

    The name of a special token in a text is ordinary text, or with ``special_tokens`` that token.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = not special_tokens
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def byte_level_cache(definition: str, special_tokens: bool = False) -> WordCache:
    """Encodes with a byte-level BPE tokenizer that keeps a word's space with the word."""
    key = hash(definition), special_tokens
    if key not in _CACHE:
        tokenizer = load_tokenizer(definition, special_tokens)

        def encode(texts):
            return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

        vocabulary = tokenizer.get_vocab()
        begins = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        begins[[number for token, number in vocabulary.items() if token.startswith(_SPACE)]] = True
        _CACHE[key] = WordCache(encode, begins, " ", " ", "<u2" if len(begins) <= 1 << 16 else "<u4", 900_000)
    return _CACHE[key]


def _filesystem(folder: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(folder)


class _Writer:
    """One file of sequences, filled document by document."""

    def __init__(self, sink, dtype: np.dtype, length: int):
        self._length, self._dtype = length, dtype
        value = pa.from_numpy_dtype(dtype)
        self._types = (pa.list_(value, length), pa.list_(pa.bool_(), length))
        self._file = pa.ipc.new_file(sink, pa.schema([("ids", self._types[0]), ("mask", self._types[1])]))
        self._waiting: list[np.ndarray] = []
        self._held = 0

    def add(self, ids: np.ndarray) -> None:
        self._waiting.append(ids)
        self._held += len(ids)
        if self._held >= self._length * _SEQUENCES_PER_BATCH:
            self._write(self._held // self._length * self._length)

    def _write(self, count: int) -> None:
        ids = np.concatenate(self._waiting)
        self._waiting, self._held = [ids[count:]], len(ids) - count
        ids = ids[:count]
        mask = np.ones(len(ids), dtype=bool)
        if gap := -len(ids) % self._length:
            ids, mask = np.pad(ids, (0, gap)), np.pad(mask, (0, gap))
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self._length) for x in (ids, mask)]
        self._file.write_batch(pa.RecordBatch.from_arrays(columns, ["ids", "mask"]))

    def close(self) -> None:
        if self._held:
            self._write(self._held)
        self._file.close()


def write_token_files(
    docs: DataFrame,
    tokenizer_definition: str,
    folder: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 0,
    sequence_length: int = 2048,
    special_tokens: bool = False,
) -> DataFrame:
    """Write all documents under ``folder`` and return (file, tokens) in the files' order.

    Ids ascend through the files, NULL first; rows with equal ids follow each other in
    the order of their texts.  NULL texts count as empty: they are their end id alone.
    ``tokenizer_definition`` is the tokenizer's JSON text.  With ``special_tokens`` the name of a special
    token in a text becomes that token, else ordinary ones.  ``folder`` must be new and
    shared by the cluster.  Ids take two bytes where the vocabulary allows.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_definition)

    def write(batches):
        cache = byte_level_cache(definition.value, special_tokens)
        fs, root = _filesystem(folder)
        fs.create_dir(root)
        name, own = f"{TaskContext.get().partitionId():06d}", uuid.uuid4().hex
        sink = places = writer = None
        start = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                sink = fs.open_output_stream(f"{root}/.{own}-tokens")
                writer = _Writer(sink, cache.dtype, sequence_length)
                place_sink = fs.open_output_stream(f"{root}/.{own}-documents")
                kind = pa.schema([("id", batch.column(0).type), ("start", pa.int64()), ("n_tokens", pa.int64())])
                places = pa.ipc.new_file(place_sink, kind)
            sizes = []
            for ids in cache.encode([text or "" for text in batch.column(1).to_pylist()]):
                writer.add(np.append(ids, np.array(end_id, dtype=ids.dtype)))
                sizes.append(len(ids) + 1)
            ends = start + np.cumsum(sizes)
            places.write_batch(pa.RecordBatch.from_arrays([batch.column(0), pa.array(ends - sizes), pa.array(sizes, pa.int64())], schema=kind))
            start = int(ends[-1])
        if writer is not None:
            for part, out in ((writer, sink), (places, place_sink)):
                part.close()
                out.close()
            for what in ("tokens", "documents"):
                fs.move(f"{root}/.{own}-{what}", f"{root}/{name}.{what}.arrow")
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([start], pa.int64())], ["file", "tokens"])

    ordered = docs.select(id_col, text_col).repartitionByRange(F.col(id_col).asc_nulls_first())
    files = ordered.sortWithinPartitions(F.col(id_col).asc_nulls_first(), text_col).mapInArrow(write, "file string, tokens long")
    with small_batches(docs.sparkSession, "8m"):
        return files.checkpoint()


def read_token_files(spark: SparkSession, folder: str, files: DataFrame, id_type: T.DataType, id_col: str = "doc_id") -> DataFrame:
    """(id, start, ids) of every document, read from the files that ``write_token_files`` reported.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned
    32-bit integers, the end id included.
    """
    before = F.expr("sum(tokens) over (order by file) - tokens")  # one row a file
    named = files.select("file", before.alias("before"))

    def read(batches):
        fs, root = _filesystem(folder)
        for batch in batches:
            for name, offset in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                with fs.open_input_file(f"{root}/{name}.tokens.arrow") as data, fs.open_input_file(f"{root}/{name}.documents.arrow") as index:
                    yield from _documents(pa.ipc.open_file(data), pa.ipc.open_file(index), offset, id_col)

    fields = [T.StructField(id_col, id_type), T.StructField("start", T.LongType()), T.StructField("ids", T.BinaryType())]
    return named.repartition(max(1, files.count()), "file").mapInArrow(read, T.StructType(fields))


def _documents(data: pa.RecordBatchFileReader, index: pa.RecordBatchFileReader, before: int, id_col: str):
    """The documents of one file, a batch at a time; ids are widened to 32 bits."""
    batches = (data.get_batch(i).column(0).flatten().to_numpy() for i in range(data.num_record_batches))
    held = np.zeros(0, dtype="<u4")
    for i in range(index.num_record_batches):
        places = index.get_batch(i)
        out = []
        for size in places.column(2).to_pylist():
            parts = [held]
            while sum(map(len, parts)) < size:
                parts.append(next(batches))
            ids = np.concatenate(parts) if len(parts) > 1 else held
            out.append(ids[:size].astype("<u4").tobytes())
            held = ids[size:]
        starts = pa.array(places.column(1).to_numpy() + before)
        yield pa.RecordBatch.from_arrays([places.column(0), starts, pa.array(out, pa.binary())], [id_col, "start", "ids"])
