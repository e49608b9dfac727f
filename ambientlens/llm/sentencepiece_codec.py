"""SentencePiece models on the ``tokenizers`` library.

The model file is a protocol buffer.  Its pieces, scores and settings are rebuilt as a
tokenizer: the normaliser, the marker that stands for a space, unigram scores or
byte-pair merges, and bytes for characters that no piece covers.  Every new word is
also encoded by the SentencePiece library, and a difference stops the job.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .word_cache import WordCache
from .words import with_id_type

MARKER = "▁"
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _USER_DEFINED, _BYTE = 1, 2, 3, 4, 6
_CODECS: dict[int, Codec] = {}


class ParityError(ValueError):
    """The rebuilt tokenizer and the SentencePiece library disagree."""


def _merges(pieces: list[str], scores: list[float]) -> list[tuple[str, str]]:
    """Byte-pair merges in the order of the scores of what they make."""
    at = {piece: i for i, piece in enumerate(pieces)}
    made = []
    for piece, score in zip(pieces, scores, strict=True):
        cuts = [(piece[:i], piece[i:]) for i in range(1, len(piece)) if piece[:i] in at and piece[i:] in at]
        made += [(-score, at[piece], at[a], at[b], (a, b)) for a, b in cuts]
    return [merge[-1] for merge in sorted(made)]


def build_tokenizer(model: bytes):
    """A tokenizer of the ``tokenizers`` library with the ids of a SentencePiece model."""
    from sentencepiece import sentencepiece_model_pb2
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers

    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model)
    pieces = [(p.piece, p.score, p.type) for p in proto.pieces]
    trainer, rules = proto.trainer_spec, proto.normalizer_spec
    bytes_known = any(kind == _BYTE for _, _, kind in pieces)
    if trainer.model_type == _UNIGRAM:
        unknown = next(i for i, p in enumerate(pieces) if p[2] == _UNKNOWN)
        core = models.Unigram([(p, s) for p, s, _ in pieces], unknown, byte_fallback=bytes_known)
    elif trainer.model_type == _BPE:
        plain = [(p, s) for p, s, kind in pieces if kind in (_NORMAL, _USER_DEFINED)]
        core = models.BPE(
            {p: i for i, (p, _, _) in enumerate(pieces)},
            _merges([p for p, _ in plain], [s for _, s in plain]),
            unk_token=next(p for p, _, kind in pieces if kind == _UNKNOWN),
            fuse_unk=True,
            byte_fallback=bytes_known,
        )
    else:
        raise ValueError(f"model type {trainer.model_type} is neither unigram nor byte-pair")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(rules.precompiled_charsmap)] if rules.precompiled_charsmap else []
    if rules.remove_extra_whitespaces:
        steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Strip()]
    if rules.add_dummy_prefix:
        steps.append(normalizers.Prepend(MARKER if rules.escape_whitespaces else " "))
    if rules.escape_whitespaces:
        steps.append(normalizers.Replace(" ", MARKER))
    tokenizer.normalizer = normalizers.Sequence(steps)
    back = [decoders.ByteFallback(), decoders.Fuse(), decoders.Replace(MARKER, " ")]
    tokenizer.decoder = decoders.Sequence(back + [decoders.Strip(" ", 1, 0)] * rules.add_dummy_prefix)
    return tokenizer, rules


@dataclass(frozen=True)
class Codec:
    """Encodes and decodes texts with one model."""

    tokenizer: object
    cache: WordCache | None
    checked: object

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if self.cache:
            return self.cache.encode(texts)
        return [np.array(ids, dtype="<u4") for ids in self.checked(texts)]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        return [self.tokenizer.decode(x.tolist(), skip_special_tokens=False) for x in ids]


def load_codec(model: bytes) -> Codec:
    """The codec of a model, built once in a process."""
    key = hash(model)
    if key not in _CODECS:
        import sentencepiece

        tokenizer, rules = build_tokenizer(model)
        library = sentencepiece.SentencePieceProcessor(model_proto=model)

        def checked(texts: list[str]) -> list[list[int]]:
            ids = [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            for text, ours, theirs in zip(texts, ids, library.encode(texts, num_threads=1), strict=True):
                if ours != theirs:
                    raise ParityError(f"{text[:80]!r}: {ours[:20]} instead of {theirs[:20]}")
            return ids

        vocabulary = tokenizer.get_vocab()
        inner = any(MARKER in piece.lstrip(MARKER) for piece in vocabulary)
        begins = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        begins[[number for piece, number in vocabulary.items() if piece.startswith(MARKER)]] = True
        by_word = rules.add_dummy_prefix and rules.escape_whitespaces and not inner and not rules.precompiled_charsmap
        by_word = by_word and not rules.remove_extra_whitespaces and "BPE" in type(tokenizer.model).__name__
        # A word after a space is encoded like a text of its own: both begin with the marker.
        _CODECS[key] = Codec(tokenizer, WordCache(checked, begins, "", MARKER, "<u4", 150_000) if by_word else None, checked)
    return _CODECS[key]


def encode_texts(
    docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", round_trip: bool = False
) -> DataFrame:
    """(id, ids, n_tokens) for every row: the token ids of its whole text.

    With ``round_trip`` a last column says whether the ids decode to exactly the text.
    NULL and empty texts have no ids.  Repeated rows each give a row; other columns are
    ignored.  The library's threads follow ``RAYON_NUM_THREADS`` on the executors.
    """
    model = _shared(docs, model_path)

    def encode(batches):
        codec = load_codec(model.value)
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            ids = codec.encode(texts)
            ends = np.cumsum([0] + [len(x) for x in ids], dtype=np.int32)
            values = np.concatenate(ids).astype(np.int32) if ids else np.zeros(0, np.int32)
            columns = [batch.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(values)), pa.array(np.diff(ends).astype(np.int64))]
            if round_trip:
                columns.append(pa.array([back == text for back, text in zip(codec.decode(ids), texts, strict=True)], pa.bool_()))
            yield pa.RecordBatch.from_arrays(columns, schema.fieldNames())
        if codec.cache:
            codec.cache.release()

    fields = [T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("n_tokens", T.LongType())]
    schema = with_id_type(docs, id_col, *fields, *[T.StructField("round_trip", T.BooleanType())] * round_trip)
    return docs.select(id_col, text_col).mapInArrow(encode, schema)


def decode_ids(rows: DataFrame, model_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """(id, text) for every row: the text its token ids stand for; NULL or no ids give an empty text."""
    model = _shared(rows, model_path)

    def decode(batches):
        codec = load_codec(model.value)
        for batch in batches:
            ids = [np.array(x or [], dtype=np.int64) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codec.decode(ids), pa.string())], [id_col, "text"])

    return rows.select(id_col, ids_col).mapInArrow(decode, with_id_type(rows, id_col, T.StructField("text", T.StringType())))


def _shared(rows: DataFrame, path: str):
    with open(os.fspath(path), "rb") as file:
        return rows.sparkSession.sparkContext.broadcast(file.read())
