"""Packing tokenised documents into sequences of fixed length by a histogram of their lengths."""

from __future__ import annotations

import base64
import zlib
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sidecar_lake.llm.frames import rank_within, schema_with, small
from sidecar_lake.session import stage

# How byte-level BPE vocabularies of this kind split text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
SEPARATOR = 0


def load_tokenizer(ranks_file: str) -> tiktoken.Encoding:
    """The byte-level BPE whose tokens and ranks a ``.tiktoken`` file lists."""
    lines = (line.split() for line in Path(ranks_file).read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(Path(ranks_file).stem, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def plan_packs(lengths: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Packing patterns for a histogram of lengths, as (packs, [(length, copies), ...]).

    Shortest pack first: lengths are placed from the longest down, each into
    the packs with the most free space; where none has room, new packs are
    filled with the length. All packs of one pattern change together, so the
    work depends on the number of different lengths, not of documents.
    """
    open_packs: dict[int, list[tuple[int, tuple[tuple[int, int], ...]]]] = defaultdict(list)
    for length in sorted((n for n, count in lengths.items() if count), reverse=True):
        todo = lengths[length]
        while todo:
            space = max((s for s, packs in open_packs.items() if packs), default=0)
            if space < length:
                break
            packs, content = open_packs[space].pop()
            used = min(packs, todo)
            copies = max(1, min(space // length, todo // packs))
            if packs > used:
                open_packs[space].append((packs - used, content))
            open_packs[space - copies * length].append((used, (*content, (length, copies))))
            todo -= used * copies
        if todo:
            full, rest = divmod(todo, capacity // length)
            for packs, copies in ((full, capacity // length), (1, rest)):
                if packs and copies:
                    open_packs[capacity - copies * length].append((packs, ((length, copies),)))
    return [(packs, list(content)) for _, group in sorted(open_packs.items()) for packs, content in group]


def _places(patterns: list[tuple[int, list[tuple[int, int]]]]) -> list[tuple[int, int, int, int, int, int]]:
    """For each length the ranks that each pattern takes: length, first rank, end rank, first sequence, copies, offset."""
    taken: dict[int, int] = defaultdict(int)
    places, sequence = [], 0
    for packs, content in patterns:
        offset = 0
        for length, copies in content:
            first = taken[length]
            taken[length] += packs * copies
            places.append((length, first, taken[length], sequence, copies, offset))
            offset += length * copies
        sequence += packs
    return places


def pack_documents(docs: DataFrame, ranks_file: str, capacity: int = 1024, keep_ids: bool = True) -> DataFrame:
    """Tokenise whole documents and place them in sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (the document's tokens
    before it), ``length``, ``ids`` (if asked for), ``ids_crc32`` (of the ids as
    little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id`` and
    ``offset``. Each document ends with the separator token; one longer than a
    sequence is cut into full sequences and a rest. Only the counts of
    different lengths reach the driver, where the patterns are planned; pieces
    find their place by their rank among the pieces of equal length.

    The same vocabulary as a ``.json`` tokenizer lies beside the rank file. It
    is slower, but encodes texts whose runs of white space are too long for the
    first one's split pattern.

    A null or empty text is the separator alone. Repeated rows are packed like
    any other. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(load_tokenizer(ranks_file))
    # Tasks load this one only when they need it.
    patient = spark.sparkContext.broadcast(Tokenizer.from_file(str(Path(ranks_file).with_suffix(".json"))))
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * keep_ids

    def encode(text: str) -> list[int]:
        try:
            return tokenizer.value.encode(text, allowed_special="all")
        except ValueError:  # the split pattern ran out of stack
            return patient.value.encode(text, add_special_tokens=False).ids

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: dict[str, list] = {name: [] for name in columns[1:]}
            owners = []
            for i, text in enumerate(batch.column("text").to_pylist()):
                ids = np.array([*encode(text or ""), SEPARATOR], dtype="<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    owners.append(i)
                    values = (start, len(piece), zlib.crc32(piece.tobytes()), len(ids), piece.astype(np.int32))
                    for name, value in zip(columns[1:], values, strict=False):
                        rows[name].append(value)
            arrays = [pa.array(rows[name], type=pa.list_(pa.int32()) if name == "ids" else pa.int64()) for name in columns[1:]]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(owners, type=pa.int64())), *arrays], names=columns)

    types = ", ".join(f"{name} {'array<int>' if name == 'ids' else 'long'}" for name in columns[1:])
    schema = schema_with(docs, "doc_id", types)
    pieces = docs.select("doc_id", "text").mapInArrow(tokenise, schema)
    stored = stage(pieces.withColumn("_at", F.monotonically_increasing_id()), "token-pieces")
    lengths = {r["length"]: r["n"] for r in stored.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    places = _places(plan_packs(lengths, capacity))
    table = spark.createDataFrame(places, "_length long, _first long, _end long, _sequence long, _copies long, _offset long")
    ranked = rank_within(stored, "length", ["_at"], "_rank", 100_000)
    own = F.col("_rank") - F.col("_first")
    return ranked.join(
        small(table, 48 * len(places)),
        (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_end")),
    ).select(
        *columns,
        (F.col("_sequence") + F.floor(own / F.col("_copies"))).alias("sequence_id"),
        (F.col("_offset") + F.col("length") * (own % F.col("_copies"))).alias("offset"),
    )
