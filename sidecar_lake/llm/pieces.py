"""SentencePiece encoding that knows which bytes of the text every piece stands for."""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

from sidecar_lake.llm.frames import schema_with, whole_row, with_outputs

# The visible character that stands for a space inside pieces.
SPACE = "▁".encode()


class AlignedNormalizer:
    """A model's text normalisation, with the source of every byte it writes."""

    def __init__(self, spec) -> None:
        rules = SentencePieceNormalizer(normalizer_spec=spec).decompile() if spec.precompiled_charsmap else []
        self._rules = dict(rules)
        self._longest = max(map(len, self._rules), default=0)
        self._starts = re.compile("[" + "".join(map(re.escape, sorted({key[0] for key in self._rules}))) + "]") if rules else None
        self._prefix, self._squeeze, self._escape = spec.add_dummy_prefix, spec.remove_extra_whitespaces, spec.escape_whitespaces

    def _mapped(self, text: str) -> tuple[bytes, np.ndarray]:
        """The text with the longest rule applied at each place, and where each byte came from."""
        parts, sources, at, byte = [], [], 0, 0

        def copy(end: int) -> None:
            nonlocal byte
            parts.append(text[at:end].encode())
            sources.append(np.arange(byte, byte + len(parts[-1]), dtype=np.int32))
            byte += len(parts[-1])

        while self._starts and (found := self._starts.search(text, at)):
            start = found.start()
            sizes = range(min(self._longest, len(text) - start), 0, -1)
            size = next((n for n in sizes if text[start : start + n] in self._rules), 0)
            copy(start + (not size))
            at = start + (size or 1)
            if size:
                parts.append(self._rules[text[start:at]].encode())
                sources.append(np.full(len(parts[-1]), byte, np.int32))
                byte += len(text[start:at].encode())
        copy(len(text))
        return b"".join(parts), np.concatenate([*sources, np.array([byte], np.int32)])

    def __call__(self, text: str) -> tuple[bytes, np.ndarray]:
        """Normalised UTF-8 bytes, and for each of them and their end an offset in the text's own bytes."""
        data, source = self._mapped(text)
        if self._squeeze:
            space = np.frombuffer(data, np.uint8) == 32
            kept = ~(space & np.concatenate([[True], space[:-1]])) if data else space
            if data and kept.any():
                kept[np.flatnonzero(~space)[-1] + 1 :] = False
            data, source = np.frombuffer(data, np.uint8)[kept].tobytes(), np.append(source[:-1][kept], source[-1])
            text = text if data else ""
        if text and self._prefix:
            data, source = b" " + data, np.append(source[0], source)
        if self._escape:
            wide = np.ones(len(source), np.int32)
            wide[:-1][np.frombuffer(data, np.uint8) == 32] = len(SPACE)
            data, source = data.replace(b" ", SPACE), np.repeat(source, wide)
        return data, source


class PieceEncoder:
    """Encodes texts with a serialized model; build one per task."""

    def __init__(self, model: bytes) -> None:
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        if proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("models that put spaces at the end of words are not supported")
        self._normalize = AlignedNormalizer(proto.normalizer_spec)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        length = {kinds.BYTE: lambda p: 1, kinds.CONTROL: lambda p: 0, kinds.UNKNOWN: lambda p: 0}
        self._lengths = np.array([length.get(p.type, lambda p: len(p.piece.encode()))(p) for p in proto.pieces])
        # The texts arrive normalised, so the merging model must leave them as they are.
        proto.normalizer_spec.Clear()
        for rule in ("add_dummy_prefix", "remove_extra_whitespaces", "escape_whitespaces"):
            setattr(proto.normalizer_spec, rule, False)
        self._model = SentencePieceProcessor(model_proto=proto.SerializeToString())

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids with begin and end, and the bytes of the text from and up to which each piece reaches."""
        data, source = self._normalize(text)
        ids = self._model.encode(data.decode(), return_type="numpy")
        lengths = self._lengths[ids]
        if (ids == self._model.unk_id()).any():
            lengths = np.array([len(piece.encode()) for piece in self._model.encode(data.decode(), return_type=str)])
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        if bounds[-1] != len(data):
            raise ValueError("the pieces do not cover the text")
        first, last = [self._model.bos_id()], [self._model.eos_id()]
        starts = np.concatenate([[0], source[bounds[:-1]], source[-1:]])
        ends = np.concatenate([[0], source[bounds[1:]], source[-1:]])
        return np.concatenate([first, ids, last]), starts, ends


def _encode_task(model):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model.value)
        for batch in batches:
            encoded = [encoder(text or "") for text in batch.column("_text").to_pylist()]
            offsets = pa.array(np.cumsum([0, *(len(ids) for ids, *_ in encoded)]), pa.int32())
            lists = [
                pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.zeros(0, np.int32), *own]).astype(np.int32)))
                for own in (zip(*encoded, strict=True) if encoded else ([], [], []))
            ]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *lists], names=["row", "ids", "starts", "ends"])

    return encode


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode whole texts as the SentencePiece library does, with begin and end ids and no sampling.

    Adds ``ids`` and, for every id, ``starts`` and ``ends``: the range of the
    text's UTF-8 bytes it stands for. The spans of a text follow each other
    without gaps, but for characters that the model's normalisation removes.
    The begin and end ids, and a space put before the text, have empty spans.

    A null text counts as empty: begin and end only. Repeated rows are encoded
    like any other, an empty table gives an empty result, and an input column
    named like an output gives way to it.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())
    packed = docs.select(whole_row(docs).alias("row"), F.col("text").alias("_text"))
    schema = schema_with(packed, "row", "ids array<int>, starts array<int>, ends array<int>")
    return with_outputs(packed.mapInArrow(_encode_task(model), schema), "row", docs.columns, ["ids", "starts", "ends"])


def decode_pieces(docs: DataFrame, model_file: str, ids: str = "ids") -> Column:
    """The texts that lists of ids stand for, as the library decodes them."""
    model = docs.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    def decode(lists: pa.Array) -> pa.Array:
        processor = SentencePieceProcessor(model_proto=model.value)
        return pa.array([None if own is None else processor.decode(own) for own in lists.to_pylist()], pa.string())

    return F.arrow_udf(decode, StringType())(ids)
