"""Data-quality audits of the catalog: repeats, broken values, class spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sidecar_lake.functions.timestamps import utc_date
from sidecar_lake.schema import CLIP_ID_COLUMNS, DETECTION_COLUMNS

# Leading or trailing white space, Unicode-aware.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def duplicate_packets(detections: DataFrame) -> DataFrame:
    """Per clip with repeats: rows, distinct rows and extra copies.

    Rows are grouped on all 13 columns (grouping treats NaN as equal to NaN),
    so repeated rows collapse in the map-side partial aggregate.
    """
    per_row = detections.groupBy(*DETECTION_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_row.groupBy(*CLIP_ID_COLUMNS)
        .agg(F.sum("copies").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("extra_copies", F.col("rows") - F.col("distinct_rows"))
        .where(F.col("extra_copies") > 0)
    )


def sanity_rules() -> list[tuple[str, object]]:
    """Value rules a catalog row should keep, as (name, breaking condition)."""
    conf = F.col("confidence")
    return [
        ("confidence_range", F.isnan(conf) | (conf < 0) | (conf > 1)),
        ("inverted_box", (F.col("x2") < F.col("x1")) | (F.col("y2") < F.col("y1"))),
        ("date_mismatch", F.col("date") != utc_date(F.col("timestamp"))),
        ("negative_frame", F.col("frame_id") < 0),
    ]


def detection_sanity_check(detections: DataFrame) -> DataFrame:
    """Rows breaking each value rule, per clip and rule."""
    broken = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in sanity_rules()]),
        lambda r: r.isNotNull(),
    )
    return (
        detections.select(*CLIP_ID_COLUMNS, F.explode(broken).alias("rule"))
        .groupBy(*CLIP_ID_COLUMNS, "rule")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def normal_class_name(name):
    """A class name without surrounding white space, in Unicode lower case."""
    return F.lower(F.regexp_replace(name, _EDGE_SPACE, ""))


def class_name_variants(detections: DataFrame) -> DataFrame:
    """Normal class names written in two or more raw spellings."""
    per_spelling = detections.groupBy("class_name").agg(F.count(F.lit(1)).alias("rows"))
    return (
        per_spelling.groupBy(normal_class_name(F.col("class_name")).alias("normal_name"))
        .agg(
            F.sort_array(F.collect_list("class_name")).alias("spellings"),
            F.sum("rows").cast("long").alias("rows"),
        )
        .where(F.size("spellings") >= 2)
    )
