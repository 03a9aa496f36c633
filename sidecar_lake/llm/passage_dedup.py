"""Removing passages that other documents, or earlier parts of a text, already contain."""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sidecar_lake.llm.frames import schema_with, small, whole_row, with_outputs
from sidecar_lake.session import stage

SPAN = "struct<start:int,end:int>"
# Scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = re.compile("[฀-໿က-႟ក-៿぀-ヿ㐀-鿿豈-﫿\U00020000-\U0003ffff]")
# Where a sentence or a line ends.
_END = re.compile(r"[.!?]+(?=\s)|[。！？]+|\n")
_WORD = re.compile(r"\S+")
# At most this many digests can each hold one in as many units.
_COMMON = 1000


def sentences(text: str) -> list[tuple[int, int]]:
    """Spans of the sentences and lines that have words; white space belongs to what follows it."""
    spans, start = [], 0
    for end in [*(m.end() for m in _END.finditer(text)), len(text)]:
        if text[start:end].strip():
            spans.append((start, end))
            start = end
    return spans


def digest(sentence: str) -> int:
    """A 64-bit digest of a sentence without regard to case and the width of white space."""
    words = " ".join(sentence.lower().split()).encode("utf-8", "surrogatepass")
    return int.from_bytes(blake2b(words, digest_size=8).digest(), "little", signed=True)


def length(text: str) -> int:
    """Words in a text; two characters of a script without spaces count as one, as do five of any other long run."""
    words = len(text.split())
    if not text.isascii():
        words += len(_UNSPACED.findall(text)) // 2
    return max(words, len(text.strip()) // 25)


def _common(mine: list[str], other: list[str]) -> int:
    """How many words two lists have in common from their start on."""
    same = 0
    while same < min(len(mine), len(other)) and mine[same].lower() == other[same].lower():
        same += 1
    return same


def repeated_passages(text: str, runs: list[dict], min_words: int) -> list[tuple[int, int]]:
    """Spans of the runs of known sentences that have enough words.

    A run reaches into the sentences around it as far as these agree, word by
    word, with the ones around its first occurrence.
    """
    spans, found = sentences(text), []
    for run in runs:
        (start, _), (_, end) = spans[run["low"]], spans[run["high"]]
        if run["low"] and run["before"]:
            own = list(_WORD.finditer(text, *spans[run["low"] - 1]))[::-1]
            if same := _common([m[0] for m in own], run["before"].split()[::-1]):
                start = own[same - 1].start()
        if run["high"] + 1 < len(spans) and run["after"]:
            own = list(_WORD.finditer(text, *spans[run["high"] + 1]))
            if same := _common([m[0] for m in own], run["after"].split()):
                end = own[same - 1].end()
        start = max(start, found[-1][1]) if found else start
        if length(text[start:end]) >= min_words:
            found.append((start, end))
    return found


def _sentence_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text or "" for text in batch.column("text").to_pylist()]
        own = [[digest(text[a:b]) for a, b in sentences(text)] for text in texts]
        counts = [len(digests) for digests in own]
        rows = pa.array(np.repeat(np.arange(len(own)), counts))
        places = np.concatenate([np.zeros(0, np.int64), *map(np.arange, counts)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(rows), batch.column("at").take(rows), pa.array(places, pa.int32()), pa.array([d for ds in own for d in ds], pa.int64())],
            names=["doc_id", "at", "n", "digest"],
        )


def _quote_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of the asked sentences; places outside the text give nothing."""
    for batch in batches:
        quotes = []
        for at, text, asked in zip(*(batch.column(name).to_pylist() for name in ("at", "text", "asked")), strict=True):
            spans = sentences(text or "")
            quotes += [(at, n, text[slice(*spans[n])]) for n in asked if 0 <= n < len(spans)]
        columns = list(zip(*quotes, strict=True)) or [(), (), ()]
        types = (pa.int64(), pa.int32(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["at", "n", "quote"])


def _cut_task(min_words: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        for batch in batches:
            texts, removed = [], []
            for text, runs in zip(batch.column("_text").to_pylist(), batch.column("runs").to_pylist(), strict=True):
                spans = repeated_passages(text, runs, min_words) if runs else []
                if spans:
                    edges = [0, *(edge for pair in spans for edge in pair), len(text)]
                    text = "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                texts.append(text)
                removed.append([{"start": a, "end": b} for a, b in spans])
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string()), pa.array(removed, pa.list_(span))], names=["row", "text", "removed"])

    return cut


def _known_sentences(units: DataFrame) -> DataFrame:
    """Sentences that occur earlier too, with the place of their first occurrence.

    Ranks are minima per task first, so a sentence that most documents share
    costs one row per task. Very common digests, of which there can be few, are
    looked up where the sentences lie; the others are joined by shuffling.
    """
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "at", "n")
    firsts = units.groupBy("digest").agg(F.min(rank).alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1")
    firsts = stage(firsts.select(F.col("digest").alias("known"), F.col("first.at").alias("first_at"), F.col("first.n").alias("first_n"), "times"), "known-sentences")
    often = F.col("times") > F.lit(units.count() / _COMMON)
    common = F.broadcast(firsts.where(often))
    same = F.col("digest") == F.col("known")
    found = units.join(common, same).union(units.join(common, same, "left_anti").join(firsts.where(~often), same))
    return found.where((F.col("at") != F.col("first_at")) | (F.col("n") != F.col("first_n"))).select("at", "n", "first_at", "first_n")


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Keep each passage of ``min_words`` or more words only where it first occurs.

    Replaces ``text`` by what is left and adds ``removed``, the spans taken out
    as code-point offsets in the original text (end exclusive). Texts are
    compared by sentences and lines; equal means the same words, whatever their
    case and spacing, and documents rank by id (nulls last). Neighbouring known
    sentences form a passage. It may begin and end inside a sentence: there the
    words next to it are compared with those next to the first occurrence. A
    shorter passage stays, so a common line or phrase does no harm.

    The rows are stored once with a row number, so repeated rows and ids are
    told apart. A null text stays null; texts without repeated passages stay as
    they are. An empty table gives an empty result. An input column named
    ``removed`` gives way.
    """
    numbered = docs.select(whole_row(docs).alias("row"), F.monotonically_increasing_id().alias("at"))
    stored = stage(numbered, "passage-rows")
    texts = stored.select(F.col("row.doc_id").alias("doc_id"), "at", F.col("row.text").alias("text"))
    units = stage(texts.mapInArrow(_sentence_task, schema_with(texts, "doc_id", "at long, n int, digest long")), "sentences")

    # Neighbours have the same distance to their number among the known sentences of a text.
    island = F.col("n") - F.row_number().over(Window.partitionBy("at").orderBy("n"))
    place = F.struct("n", "first_at", "first_n")
    runs = _known_sentences(units).withColumn("island", island).groupBy("at", "island").agg(F.min(place).alias("low"), F.max(place).alias("high"))
    runs = stage(runs.select("at", "low", "high", (F.col("low.first_n") - 1).alias("left"), (F.col("high.first_n") + 1).alias("right")), "known-runs")

    asked = runs.select(F.col("low.first_at").alias("source"), F.col("left").alias("n")).union(runs.select("high.first_at", "right"))
    asked = stage(asked.groupBy("source").agg(F.collect_set("n").alias("asked")), "asked-sentences")
    sources = texts.join(small(asked, 64 * asked.count()), F.col("at") == F.col("source")).select("at", "text", "asked")
    quotes = stage(sources.mapInArrow(_quote_task, "at long, n int, quote string"), "quoted-sentences")
    size = quotes.agg(F.sum(F.octet_length("quote") + 32)).first()[0] or 0
    for side, end, name in (("low", "left", "before"), ("high", "right", "after")):
        quoted = quotes.select(F.col("at").alias("_source"), F.col("n").alias("_n"), F.col("quote").alias(name))
        runs = runs.join(small(quoted, size), (F.col(f"{side}.first_at") == F.col("_source")) & (F.col(end) == F.col("_n")), "left").drop("_source", "_n")

    run = F.struct(F.col("low.n").alias("low"), F.col("high.n").alias("high"), "before", "after")
    per_text = runs.groupBy(F.col("at").alias("_row")).agg(F.sort_array(F.collect_list(run)).alias("runs"))
    cut = stored.join(per_text, F.col("at") == F.col("_row"), "left").select("row", F.col("row.text").alias("_text"), "runs")
    schema = schema_with(cut, "row", f"text string, removed array<{SPAN}>")
    return with_outputs(cut.mapInArrow(_cut_task(min_words), schema), "row", docs.columns, ["text", "removed"])
