"""Uniformly shuffled shards with exact sizes, in one exchange of the data."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sidecar_lake.llm.frames import rank_within, small, whole_row, with_outputs
from sidecar_lake.session import stage

# Largest population that NumPy's hypergeometric sampler accepts.
_SAMPLER_LIMIT = 10**9


def _draw(left: np.ndarray, rows: int, rng: np.random.Generator) -> np.ndarray:
    """Places per shard when ``rows`` of those left are drawn without replacement.

    Above the sampler's range every place is first drawn by itself with the
    same chance. Taking back, or adding, as many random places as the sum is off
    makes every choice of ``rows`` places equally likely.
    """
    total = int(left.sum())
    if total < _SAMPLER_LIMIT:
        return rng.multivariate_hypergeometric(left, rows, method="marginals")
    drawn = rng.binomial(left, rows / total)
    missing = rows - int(drawn.sum())
    pool = left - drawn if missing > 0 else drawn
    picks = rng.choice(int(pool.sum()), abs(missing), replace=False, shuffle=False)
    change = np.bincount(np.searchsorted(np.cumsum(pool), picks, side="right"), minlength=len(left))
    return drawn + np.sign(missing) * change


def draw_matrix(rows_per_partition: list[int], shards: int, seed: int) -> list[list[int]]:
    """How many rows each partition sends to each shard, as a uniform shuffle would.

    Shard sizes differ by at most one. Each partition draws without
    replacement from the places left.
    """
    rng = np.random.default_rng(seed)
    total = sum(rows_per_partition)
    left = np.full(shards, total // shards, dtype=np.int64)
    left[rng.permutation(shards)[: total % shards]] += 1
    matrix = []
    for rows in rows_per_partition:
        drawn = _draw(left, rows, rng)
        left = left - drawn
        matrix.append(drawn.tolist())
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 20) -> DataFrame:
    """Deal whole rows into ``shards`` shards as a uniform random shuffle does.

    Adds ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard);
    shard sizes differ by at most one. Every partition permutes its rows
    locally and is stored once, so its row count cannot change between the draw
    and the exchange. The counts per partition and shard are drawn from the
    hypergeometric law, rows follow them to their shard, and a second random
    order there gives the slot.

    Nulls, equal rows and rows without text are dealt like any other. An empty
    table gives an empty result. Input columns named ``shard`` or ``slot`` are
    replaced.
    """
    spark = rows.sparkSession
    permuted = (
        rows.select(whole_row(rows).alias("row"), F.rand(seed).alias("_local"), F.rand(seed + 1).alias("_final"))
        .sortWithinPartitions("_local")
        .select("row", "_final", F.monotonically_increasing_id().alias("_at"))
    )
    stored = stage(permuted, "shard-rows")
    # The upper bits of the id number the partition, the lower 33 bits the row in it.
    part, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    counts = sorted((r["part"], r["n"]) for r in stored.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).collect())
    matrix = draw_matrix([n for _, n in counts], shards, seed)
    bounds = [(p, np.cumsum(drawn).tolist()) for (p, _), drawn in zip(counts, matrix, strict=True)]
    layout = small(spark.createDataFrame(bounds, "_part long, _bounds array<long>"), len(bounds) * (shards + 2) * 8)
    dealt = stored.join(layout, part == F.col("_part")).select(
        "row", "_final", "_at", F.size(F.filter("_bounds", lambda bound: bound <= place)).alias("shard")
    )
    return with_outputs(rank_within(dealt, "shard", ["_final", "_at"], "slot", 10_000), "row", rows.columns, ["shard", "slot"])
