"""Near-duplicate groups: MinHash signatures joined through a multi-index of their chunks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sidecar_lake.llm.components import connected_components
from sidecar_lake.llm.frames import WORD, schema_with, small, whole_row
from sidecar_lake.llm.words import SPACED_WORDS, WordHasher, mix
from sidecar_lake.session import stage

# A signature has CHUNKS * CHUNK symbols of 16 bits, one per hash function.
CHUNKS, CHUNK = 12, 5
SYMBOLS = CHUNKS * CHUNK
# Two signatures that differ in up to 23 symbols differ in at most one symbol
# of some chunk (else all 12 chunks would have two), so leaving out each symbol
# of each chunk in turn finds every such pair. At a similarity of 0.8 a symbol
# differs with a chance of 0.2, and more than 23 of 60 do in 2 of 10,000 pairs.
MAX_DISTANCE = 2 * CHUNKS - 1
_SHINGLE_BITS = 48
# Groups of many similar texts are told apart by bitmaps: each bit is the parity of
# the shingles hashed to it, so bitmaps differ in no more bits than sets in shingles.
_MAP_BITS = 4096
# Classes under one key are compared in blocks of this many.
_BLOCK = 1000


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per slice of texts: its first row, bounds, and each text's sorted distinct shingles of ``size`` words.

    A text with fewer words has them all as its one shingle; without words it has none.
    """
    for first, bounds, words in WordHasher(SPACED_WORDS).hash_batch(texts):
        counts = np.diff(bounds)
        text = np.repeat(np.arange(len(counts)), counts)
        shingles = words
        for step in range(1, size):
            # A word's shingle takes in the words after it while they belong to the same text.
            within = np.zeros(len(words), dtype=bool)
            followed = max(0, len(words) - step)
            within[:followed] = text[step:] == text[:followed]
            following = np.roll(words, -step)
            shingles = np.where(within, mix(shingles * np.uint64(3) + following), shingles)
        place = np.arange(len(words)) - bounds[:-1][text]
        own = place < np.maximum(counts - size + 1, 1)[text]
        keyed = (text[own].astype(np.uint64) << np.uint64(_SHINGLE_BITS)) | (shingles[own] >> np.uint64(64 - _SHINGLE_BITS))
        unique = np.unique(keyed)
        ends = np.searchsorted(unique, np.arange(len(bounds), dtype=np.uint64) << np.uint64(_SHINGLE_BITS))
        yield first, ends, unique & np.uint64((1 << _SHINGLE_BITS) - 1)


def set_ids(ends: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """A 64-bit id of each text's set, the same for equal sets."""
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(shingles + np.uint64(1)), dtype=np.uint64)])
    return mix(sums[ends[1:]] - sums[ends[:-1]] + np.diff(ends).astype(np.uint64)).view(np.int64)


def signatures(ends: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """MinHash signatures, one row of 16-bit symbols per non-empty set."""
    starts = ends[:-1][np.diff(ends) > 0]
    factors = mix(np.arange(1, SYMBOLS + 1, dtype=np.uint64)) | np.uint64(1)
    spread = mix(shingles + np.uint64(0x5851F42D4C957F2D))
    lowest = np.empty((len(starts), SYMBOLS), dtype=np.uint64)
    for k, factor in enumerate(factors):
        hashed = spread * factor
        hashed ^= hashed >> np.uint64(32)
        lowest[:, k] = np.minimum.reduceat(hashed * factor, starts) if len(starts) else 0
    return (mix(lowest) >> np.uint64(48)).astype(np.uint16)


def parity_maps(ends: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Per set a bitmap whose bits tell whether an odd number of shingles hash to them."""
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    places, counts = np.unique(text * _MAP_BITS + (mix(shingles) % np.uint64(_MAP_BITS)).astype(np.int64), return_counts=True)
    odd = places[counts % 2 == 1]
    maps = np.zeros((len(ends) - 1) * _MAP_BITS // 8, dtype=np.uint8)
    np.add.at(maps, odd >> 3, (1 << (odd & 7)).astype(np.uint8))
    return maps.reshape(-1, _MAP_BITS // 8)


def largest_map_distance(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Most bits in which the maps of two similar sets with ``sizes`` shingles together differ.

    Similar sets differ in a bounded number of shingles. In large sets several
    of these fall on one bit; five standard deviations are then allowed for.
    """
    shingles = sizes * (100 - percent) / (100 + percent)
    expected = _MAP_BITS / 2 * (1 - np.exp(-2 * shingles / _MAP_BITS))
    return np.minimum(shingles, expected + 5 * np.sqrt(_MAP_BITS) / 2)


def _sketch_task(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, ends, shingles in shingle_sets(batch.column("text"), size):
                counts = np.diff(ends)
                rows = iter(signatures(ends, shingles))
                signed = [next(rows).tobytes() if n else None for n in counts]
                own = batch.slice(first, len(counts))
                yield pa.RecordBatch.from_arrays(
                    [own.column("doc_id"), own.column("text_key"), pa.array(counts.astype(np.int64)), pa.array(set_ids(ends, shingles)), pa.array(signed, type=pa.binary())],
                    names=["doc_id", "text_key", "n_shingles", "set_id", "signature"],
                )

    return sketch


def _set_task(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, ends, shingles in shingle_sets(batch.column("text"), size):
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(shingles.view(np.int64)))
                maps = [row.tobytes() for row in parity_maps(ends, shingles)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(set_ids(ends, shingles)), lists, pa.array(maps, type=pa.binary())],
                    names=["set_id", "shingles", "map"],
                )

    return sets


def _chunk_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each signature the keys of all its chunks with each symbol left out in turn.

    ``part`` tells the chunk and the symbol left out.
    """
    for batch in batches:
        joined = b"".join(batch.column("signature").to_pylist())
        symbols = np.frombuffer(joined, dtype=np.uint16).reshape(-1, CHUNKS, CHUNK).astype(np.uint64)
        keys = np.empty((len(symbols), CHUNKS, CHUNK), dtype=np.uint64)
        number = mix(np.arange(1, CHUNKS + 1, dtype=np.uint64))
        for out in range(CHUNK):
            packed = np.zeros((len(symbols), CHUNKS), dtype=np.uint64)
            for j in (j for j in range(CHUNK) if j != out):
                packed = (packed << np.uint64(16)) | symbols[:, :, j]
            keys[:, :, out] = mix(packed ^ mix(number + np.uint64(out)))
        ids = np.repeat(batch.column("set_id").to_numpy(), SYMBOLS)
        parts = np.tile(np.arange(SYMBOLS, dtype=np.int32), len(symbols))
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.reshape(-1).view(np.int64)), pa.array(parts), pa.array(ids)], names=["key", "part", "set_id"]
        )


def _close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose signatures are within the distance."""
    for batch in batches:
        left, right = (
            np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint16).reshape(-1, SYMBOLS) for c in ("sa", "sb")
        )
        yield batch.filter(pa.array((left != right).sum(axis=1) <= MAX_DISTANCE)).select(["a", "b"])


def _full_sets(classes: DataFrame, asked: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """Shingle sets and bitmaps of the asked classes, read from one text of each."""
    wanted = stage(classes.join(asked.distinct(), "set_id").select(F.col("text_key").alias("wanted")), "wanted-texts")
    texts = docs.select(F.xxhash64("text").alias("text_key"), "text").join(
        small(wanted, 16 * wanted.count()), F.col("text_key") == F.col("wanted"), "left_semi"
    )
    sets = texts.select("text").mapInArrow(_set_task(size), "set_id long, shingles array<long>, map binary")
    return stage(sets.groupBy("set_id").agg(F.first("shingles").alias("shingles"), F.first("map").alias("map")), "shingle-sets")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose full shingle sets are similar enough."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set_id").alias(side), F.col("shingles").alias(f"s{side}")), side)
    shared = F.size(F.array_intersect("sa", "sb"))
    union = F.size("sa") + F.size("sb") - shared
    return stage(pairs.where(100 * shared >= percent * union).select("a", "b"), "near-links")


def _star_links(members: DataFrame, classes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between each class and the smallest class under each of its keys."""
    pairs = members.where("set_id != center").select(F.col("center").alias("a"), F.col("set_id").alias("b")).distinct()
    for side in ("a", "b"):
        signed = classes.select(F.col("set_id").alias(side), F.col("signature").alias(f"s{side}"))
        pairs = pairs.join(signed, side)
    close = stage(pairs.select("a", "b", "sa", "sb").mapInArrow(_close, "a long, b long"), "close-pairs")
    asked = close.select(F.col("a").alias("set_id")).union(close.select("b"))
    return _similar(close, _full_sets(classes, asked, docs, size), percent)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents connected by shingle sets with a Jaccard similarity of ``percent`` or more.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (smallest id in the
    group) and ``kept`` (is that id its own), one row per document.

    Documents with equal sets are one class from the start. Classes that share
    a chunk key are compared in three steps: first each with the smallest class
    of the key, which joins large groups with one comparison per member, then
    each with its nearest outside its group, at last all across groups that
    still share a key. Each candidate pair is tested on signature distance and
    confirmed on the full sets.

    A null or empty text has no shingles, links with nothing and is kept. Rows
    with a null id can be linked but give no group its id. Repeated rows get
    equal results. An empty table gives an empty result.
    """
    rooted = _grouped(docs, shingle_words, percent)
    first = rooted.where(F.col("root").isNotNull()).groupBy(F.col("root").alias("_root")).agg(F.min("doc_id").alias("_first"))
    grouped = rooted.join(first, F.col("root") == F.col("_root"), "left").withColumn(
        "component_id", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("_first"))
    )
    return grouped.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One whole row of every group of ``near_duplicates``: the one with the smallest id, nulls last.

    Documents without words all stay. Of repeated rows in a group one stays.
    """
    rooted = _grouped(docs, shingle_words, percent).where(F.col("root").isNotNull())
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key", "n")
    first = rooted.groupBy("root", "doc_id", "text_key").agg(F.count(F.lit(1)).alias("n")).groupBy("root").agg(F.min(rank).alias("first"))
    first = stage(first.select(F.col("first.doc_id").alias("id"), F.col("first.text_key").alias("key"), F.col("first.n").alias("n")), "near-survivors")
    rows = docs.select(whole_row(docs).alias("row"), F.col("doc_id"), F.xxhash64("text").alias("text_key"))
    same = (F.col("text_key") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("id"))
    worded = rows.where(F.regexp_like("row.text", F.lit(WORD)))
    once = worded.join(first.where("n = 1"), same, "left_semi")
    repeated = worded.join(first.where("n > 1"), same, "left_semi").dropDuplicates(["doc_id", "text_key"])
    wordless = rows.where(~F.coalesce(F.regexp_like("row.text", F.lit(WORD)), F.lit(False)))
    return once.union(repeated).union(wordless).select("row.*")


def _grouped(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Every document with the hash of its text, its number of shingles and the root of its group, null without words."""
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    sketches = stage(
        keyed.mapInArrow(
            _sketch_task(shingle_words),
            schema_with(docs, "doc_id", "text_key long, n_shingles long, set_id long, signature binary"),
        ),
        "sketches",
    )
    classes = stage(
        sketches.where("n_shingles > 0").groupBy("set_id").agg(F.first("signature").alias("signature"), F.min("text_key").alias("text_key")),
        "shingle-classes",
    )
    keys = classes.select("set_id", "signature").mapInArrow(_chunk_keys, "key long, part int, set_id long")
    shared = keys.groupBy("key").agg(F.min("set_id").alias("center"), F.max("set_id").alias("last")).where("center < last")
    members = stage(keys.join(shared, "key").select("key", "part", "center", "set_id"), "chunk-members")

    links = _star_links(members, classes, docs, shingle_words, percent)
    for nearest_only in (True, False):
        roots = connected_components(links)
        links = links.union(_cross_links(members, roots, classes, docs, shingle_words, percent, nearest_only))
    roots = connected_components(links)

    return stage(
        sketches.join(roots, F.col("set_id") == F.col("node"), "left").select(
            "doc_id", "text_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("root", "set_id")).alias("root")
        ),
        "near-groups",
    )


def _cross_links(
    members: DataFrame, roots: DataFrame, classes: DataFrame, docs: DataFrame, size: int, percent: int, nearest_only: bool
) -> DataFrame:
    """Links between classes that share a key but lie in different groups so far.

    Comparisons with a key's center are done already. The rest under a key is
    cut into blocks, every two blocks meet in one cell, and cells are dealt
    evenly over tasks. A cell compares signatures in memory and returns only
    close pairs, so a large group neither fills a task nor turns into pairs.
    """
    grouped = members.where("set_id != center").join(roots, F.col("set_id") == F.col("node"), "left").select(
        "key", "part", "set_id", F.coalesce("root", "set_id").alias("root")
    )
    mixed = grouped.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("root").alias("low"), F.max("root").alias("high"))
    mixed = mixed.where("low < high").select("key", F.ceil(F.col("n") / _BLOCK).cast("int").alias("blocks"))
    rows = stage(grouped.join(mixed, "key"), "mixed-members")
    sets = _full_sets(classes, rows.select("set_id"), docs, size)
    known = classes.select("set_id", "signature").join(sets.select("set_id", "map", F.size("shingles").alias("n")), "set_id")
    # A row goes to as many cells as its key has blocks.
    tasks = max(1, (rows.agg(F.sum("blocks")).first()[0] or 0) // 10_000)
    cells = (
        rows.join(known, "set_id")
        .withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("cell", F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")))
        .select("cell", "part", "set_id", "root", "signature", "map", "n", (F.col("block") <= F.col("other")).alias("left"), (F.col("block") >= F.col("other")).alias("right"))
    )
    pairs = cells.groupBy(F.pmod("cell", F.lit(tasks))).applyInArrow(_compare_cells(percent, nearest_only), "a long, b long")
    return _similar(pairs.distinct(), sets, percent)


def _compare_cells(percent: int, nearest_only: bool):
    """Close pairs of different groups in each cell, each pair only under the first key that it shares.

    With ``nearest_only`` each class gives at most its closest pair in the cell.
    """

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("cell")
        column = {name: table.column(name).to_numpy() for name in ("cell", "part", "set_id", "root", "left", "right", "n")}
        signature = np.frombuffer(b"".join(table.column("signature").to_pylist()), dtype=np.uint16).reshape(-1, CHUNKS, CHUNK)
        maps = np.frombuffer(b"".join(table.column("map").to_pylist()), dtype=np.uint64).reshape(-1, _MAP_BITS // 64)
        edges = np.flatnonzero(np.diff(column["cell"], prepend=column["cell"][:1] - 1, append=column["cell"][-1:] + 1))
        found: list[np.ndarray] = []
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            right = start + np.flatnonzero(column["right"][start:end])
            chunk, out = divmod(int(column["part"][start]), CHUNK)
            for row in start + np.flatnonzero(column["left"][start:end]):
                # Within one block both sides hold all rows, so each pair is taken once.
                others = right[(column["root"][right] != column["root"][row]) & ((right > row) | ~column["left"][right] | ~column["right"][row])]
                if not len(others):
                    continue
                sizes = column["n"][others] + column["n"][row]
                distance = np.bitwise_count(maps[others] ^ maps[row]).sum(axis=1)
                close = distance <= largest_map_distance(sizes, percent)
                others, distance = others[close], (distance / sizes)[close]
                differs = signature[others] != signature[row]
                errors = differs.sum(axis=2)
                first = (errors <= 1).argmax(axis=1) == chunk
                # With no error in the chunk all its keys are shared; the first stands for them.
                place = np.where(errors[:, chunk] == 0, 0, differs[:, chunk].argmax(axis=1)) == out
                others, distance = others[first & place], distance[first & place]
                if nearest_only and len(others):
                    others = others[[distance.argmin()]]
                if len(others):
                    found.append(np.stack([np.full(len(others), column["set_id"][row]), column["set_id"][others]]))
        pairs = np.concatenate(found, axis=1) if found else np.zeros((2, 0), dtype=np.int64)
        return pa.table({"a": pairs.min(axis=0), "b": pairs.max(axis=0)})

    return compare
