"""Frame helpers shared by the corpus operators."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sidecar_lake.session import configure
from sidecar_lake.sources.tables import table_path

# White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
# Largest table that operators hand to every executor; anything larger is joined by shuffling.
BROADCAST_BYTES = 8 << 20


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a tables folder with all its columns."""
    configure(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def whole_row(df: DataFrame) -> Column:
    """All columns of a frame as one struct, so that no later column can clash with them."""
    return F.struct(*[F.col(f"`{name}`") for name in df.columns])


def schema_with(df: DataFrame, column: str, outputs: str) -> StructType:
    """Schema of one column of a frame followed by outputs in DDL, as Arrow functions declare it."""
    return StructType([df.schema[column], *StructType.fromDDL(outputs).fields])


def with_outputs(df: DataFrame, row: str, columns: list[str], outputs: list[str]) -> DataFrame:
    """Columns of the packed input row, then the outputs; an input column named like an output gives way."""
    taken = {name.lower() for name in outputs}
    kept = [F.col(row).getField(name).alias(name) for name in columns if name.lower() not in taken]
    return df.select(*kept, *outputs)


def small(df: DataFrame, size: int) -> DataFrame:
    """Mark a table of ``size`` bytes for broadcast if it is below the bound."""
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


def rank_within(rows: DataFrame, group: str, order: list[str], name: str, task_rows: int = 50_000) -> DataFrame:
    """Add a gapless rank from 0 within each group, in an arbitrary but repeatable order.

    ``rows`` must be stored (it is read twice) and ``order`` must tell rows
    apart. Each group is dealt by hash into blocks of about ``task_rows`` rows;
    a row's rank is its place in the block plus the sizes of the blocks before
    it, so a group with a large share of all rows spans many tasks.
    """
    blocks = max(1, ceil(rows.count() / task_rows))
    dealt = rows.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    sizes = dealt.groupBy(group, "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        F.col(group).alias("_group"),
        F.col("_block").alias("_in"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    place = F.row_number().over(Window.partitionBy(group, "_block").orderBy(*order))
    return (
        dealt.join(offsets, (F.col(group) == F.col("_group")) & (F.col("_block") == F.col("_in")))
        .withColumn(name, F.col("_offset") + place - 1)
        .drop("_block", "_group", "_in", "_offset")
    )
