"""Best-scoring documents for each of many query texts, by exact pruned inner products."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sidecar_lake.llm.words import PLAIN_WORDS, WordHasher
from sidecar_lake.session import stage

# Query texts searched in one pass over the documents; more of them take more passes.
ITEM_BYTES = 4 << 20
BUCKET_DOCS = 1024
CHUNK_DOCS = 16 * BUCKET_DOCS
CHUNK_ENTRIES = 4 << 20
# Longest buckets that are searched first, to learn how good a match must be.
FIRST_BUCKETS = 64

COUNTED = "doc_id long, words long, terms array<int>, counts array<int>"
BUCKET = "longest double, doc_ids array<long>, terms array<int>, ends array<int>, docs binary, impacts binary"


def _count_task(vocabulary):
    """Per document its number of terms, and how often it holds each term of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, known = WordHasher(PLAIN_WORDS), vocabulary.value
        for batch in batches:
            for first, bounds, hashes in hasher.hash_batch(batch.column("text")):
                rows = len(bounds) - 1
                place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hit = known[place] == hashes
                row = np.repeat(np.arange(rows), np.diff(bounds))[hit]
                pairs, counts = np.unique(row * len(known) + place[hit], return_counts=True)
                offsets = pa.array(np.searchsorted(pairs, np.arange(rows + 1) * len(known)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, rows),
                        pa.array(np.diff(bounds), pa.int64()),
                        pa.ListArray.from_arrays(offsets, pa.array(pairs % len(known), pa.int32())),
                        pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32())),
                    ],
                    names=["doc_id", "words", "terms", "counts"],
                )

    return count


def _bucket_task(documents: int, words: int):
    """Impact vectors in buckets of falling length, each with an inverted list per term."""

    def buckets(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held).combine_chunks()
        lists = table.column("terms").combine_chunks()
        sizes = lists.value_lengths().to_numpy()
        terms = lists.flatten().to_numpy()
        tf = table.column("counts").combine_chunks().flatten().to_numpy().astype(np.int64)
        spread = np.array([75 + 25 * n * documents // words for n in table.column("words").to_pylist()])
        doc = np.repeat(np.arange(len(sizes)), sizes)
        impacts = 1_000_000_000 * tf // (1000 * tf + 12 * spread[doc])
        lengths = np.sqrt(np.bincount(doc, impacts.astype(float) ** 2, minlength=len(sizes)))
        order = np.argsort(-lengths, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        by_term = np.lexsort((place[doc], terms, place[doc] // BUCKET_DOCS))
        at, terms, impacts = place[doc][by_term], terms[by_term], impacts[by_term]
        ids = table.column("doc_id").combine_chunks().take(pa.array(order))
        edges = np.searchsorted(at // BUCKET_DOCS, np.arange(ceil(len(order) / BUCKET_DOCS) + 1))
        for i, (first, last) in enumerate(zip(edges, edges[1:], strict=False)):
            own, starts = np.unique(terms[first:last], return_index=True)
            values = [
                lengths[order[i * BUCKET_DOCS]],
                ids.slice(i * BUCKET_DOCS, BUCKET_DOCS).to_pylist(),
                own,
                np.append(starts[1:], last - first),
                (at[first:last] % BUCKET_DOCS).astype(np.uint16).tobytes(),
                impacts[first:last].astype(np.int32).tobytes(),
            ]
            types = [pa.float64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
            names = ["longest", "doc_ids", "terms", "ends", "docs", "impacts"]
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], names=names)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, entries = [], 0, 0
        for batch in batches:
            held.append(batch)
            rows, entries = rows + len(batch), entries + len(batch.column("terms").flatten())
            if rows >= CHUNK_DOCS or entries >= CHUNK_ENTRIES:
                yield from buckets(held)
                held, rows, entries = [], 0, 0
        if rows:
            yield from buckets(held)

    return build


class _Bucket:
    """One bucket's inverted lists, and the largest impact of each of its terms."""

    def __init__(self, batch: pa.RecordBatch, row: int) -> None:
        read = lambda name: batch.column(name)[row]
        self.longest = read("longest").as_py()
        ids = read("doc_ids").values
        self.ids, self.no_id = ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False)
        self.terms, ends = read("terms").values.to_numpy(), read("ends").values.to_numpy()
        self.starts, self.ends = np.append(0, ends[:-1]), ends
        self.docs = np.frombuffer(read("docs").as_buffer(), np.uint16)
        self.impacts = np.frombuffer(read("impacts").as_buffer(), np.int32)
        self.highest = np.maximum.reduceat(self.impacts, self.starts)

    def matches(self, terms: np.ndarray, weights: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of the bucket that score at least ``least``, and their exact scores."""
        place = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[place] == terms
        place, weights = place[known], weights[known]
        bounds = weights * self.highest[place]
        order = np.argsort(-bounds)
        rest = bounds.sum() - np.cumsum(bounds[order])
        score = np.zeros(len(self.ids), np.int64)
        found = np.zeros(0, np.int64)
        if not len(order) or bounds.sum() < least:
            return found, found
        # Terms beyond these cannot lift a document over the bound by themselves.
        needed = int(np.argmax(rest < least)) + 1
        for n, i in enumerate(order):
            if n == needed:
                found = np.flatnonzero(score + rest[n - 1] >= least)
                if not len(found):
                    return found, found
            own = slice(self.starts[place[i]], self.ends[place[i]])
            score[self.docs[own]] += weights[i] * self.impacts[own]
        found = np.flatnonzero(score >= least)
        return found, score[found]


def _search_task(items, top: int):
    """The best documents of every task for each item, longest buckets first."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = items.value
        least = [bound for *_, bound in queries]
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)) for _ in queries]
        for batch in batches:
            for row in np.argsort(-batch.column("longest").to_numpy()):
                bucket = _Bucket(batch, int(row))
                for i, (terms, weights, length, _) in enumerate(queries):
                    # A product is at most the product of the lengths; the margin covers rounding.
                    if length * bucket.longest * (1 + 1e-9) < least[i]:
                        continue
                    found, scores = bucket.matches(terms, weights, least[i])
                    if len(found):
                        scores, ids, no_id = map(np.concatenate, zip(best[i], (scores, bucket.ids[found], bucket.no_id[found]), strict=True))
                        first = np.lexsort((ids, no_id, -scores))[:top]
                        best[i] = scores[first], ids[first], no_id[first]
                        if len(first) == top:
                            least[i] = int(scores[first[-1]])
        for i, (scores, ids, no_id) in enumerate(best):
            if len(scores):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), i), pa.int32()), pa.array(ids, mask=no_id), pa.array(scores)], names=["item", "doc_id", "score"]
                )

    return search


def _search_block(docs: DataFrame, items: list, top: int) -> DataFrame:
    spark = docs.sparkSession
    hasher = WordHasher(PLAIN_WORDS)
    hashed = [h[a:b] for _, bounds, h in hasher.hash_batch(pa.array([r.text for r in items], pa.string())) for a, b in zip(bounds, bounds[1:], strict=False)]
    vocabulary = np.unique(np.concatenate(hashed))
    found = "item int, doc_id long, score long"
    nothing = spark.createDataFrame([], f"{found}, rank int")
    if not len(vocabulary):
        return nothing
    counted = stage(docs.mapInArrow(_count_task(spark.sparkContext.broadcast(vocabulary)), COUNTED), "search-terms")
    documents, words = counted.agg(F.count_if(F.col("words") > 0), F.sum("words")).first()
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, n in holding:
        weights[term] = floor(1000 * log((2 * documents + 2) / (2 * n + 1)))
    queries = []
    for own in hashed:
        terms, repeats = np.unique(np.searchsorted(vocabulary, own), return_counts=True)
        product = repeats * weights[terms]
        terms, product = terms[product > 0], product[product > 0]
        queries.append((terms, product, float(np.sqrt((product.astype(float) ** 2).sum()))))
    matching = counted.where(F.size("terms") > 0)
    buckets = stage(matching.mapInArrow(_bucket_task(documents, words or 1), BUCKET), "search-buckets")
    cut = buckets.select("longest").orderBy(F.desc("longest")).limit(FIRST_BUCKETS).agg(F.min("longest")).first()[0]
    if cut is None:
        return nothing

    def search(part: DataFrame, least: dict[int, int]) -> DataFrame:
        bounded = spark.sparkContext.broadcast([(*query, least.get(i, 1)) for i, query in enumerate(queries)])
        return part.mapInArrow(_search_task(bounded, top), found)

    longest = stage(_best(search(buckets.where(F.col("longest") >= cut), {}), top), "search-first")
    least = {r.item: r.score for r in longest.where(F.col("rank") == top).collect()}
    # Buckets too short for every item are not even read.
    needed = min((least.get(i, 1) / length for i, (*_, length) in enumerate(queries) if length), default=0)
    shorter = buckets.where((F.col("longest") < cut) & (F.col("longest") >= needed * (1 - 1e-9)))
    return _best(longest.drop("rank").union(search(shorter, least)), top)


def _best(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` best-scoring documents for each item, with ranks from 1.

    Takes ``doc_id`` and ``text`` of the documents, ``item_id`` and ``text`` of
    the items. Terms are runs of letters and digits (any character beyond ASCII
    counts as one), compared without regard to the case of A-Z. A document's
    score is the sum over the item's terms, repeats included, of the term's
    weight (higher for terms that few documents hold) times its impact (which
    rises with its occurrences and falls with the document's length); all of it
    is computed in integers.

    Documents are vectors of impacts, cut into buckets of similar length. The
    longest buckets are searched first; their scores tell which other buckets
    cannot hold a better document, as a product is at most the product of the
    lengths. Inside a bucket the largest impact of every term rules out most
    documents before the others are scored exactly.

    Returns ``item_id``, ``rank``, ``doc_id`` and ``score``; equal scores rank by
    document id, nulls last, and scores of 0 are left out. Null and empty texts
    match nothing. Repeated documents rank each, and repeated items are answered
    each. Other input columns are not returned. Items are searched in blocks of
    bounded size, each in one pass over the documents.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.select("item_id", "text")
    blocks = ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / ITEM_BYTES)
    item_type = items.schema["item_id"].dataType.simpleString()
    result = spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if own:
            ids = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(own)], f"item int, item_id {item_type}")
            ranked = _search_block(texts, own, top).join(F.broadcast(ids), "item")
            result = result.union(ranked.select(*result.columns))
    return result
