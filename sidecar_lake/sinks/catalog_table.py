"""Publishing the catalog as a named external table partitioned by date."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from sidecar_lake.schema import DETECTIONS, PUBLISHABLE_TYPES
from sidecar_lake.sources.catalog import detections_path, read_detections


class UnsupportedColumnType(TypeError):
    """Raised for a catalog column whose type the published table cannot hold."""


def column_ddl(struct=DETECTIONS) -> str:
    """Column list of the table; refuses types outside the publishable set."""
    parts = []
    for f in struct.fields:
        if not isinstance(f.dataType, PUBLISHABLE_TYPES):
            raise UnsupportedColumnType(f"column {f.name} has unsupported type {f.dataType.simpleString()}")
        parts.append(f"`{f.name}` {f.dataType.simpleString().upper()}")
    return ", ".join(parts)


def _alter(spark: SparkSession, change: str, dates: list[str], separator: str) -> None:
    if dates:
        spark.sql(f"ALTER TABLE {change} " + separator.join(f"PARTITION (date = '{day}')" for day in dates))


def register_catalog(
    spark: SparkSession, catalog_root: str, table: str = "detection_lake.detections", struct=DETECTIONS
) -> DataFrame:
    """Create the database and table if absent and make its dates those of the catalog.

    Registering again does not fail: dates written since the last registration
    become visible, and dates that have lost all their rows disappear. The
    table is external, so dropping a date from it deletes no files.
    """
    database, _, name = table.rpartition(".")
    ddl = column_ddl(struct)
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    qualified = f"`{database}`.`{name}`" if database else f"`{name}`"
    location = detections_path(catalog_root).replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified} ({ddl}) USING parquet "
        f"PARTITIONED BY (date) LOCATION '{location}'"
    )
    files = read_detections(spark, detections_path(catalog_root)).inputFiles()
    held = {found[1] for name in files if (found := re.search(r"/date=([^/]+)/[^/]+$", name))}
    shown = {row[0].removeprefix("date=") for row in spark.sql(f"SHOW PARTITIONS {qualified}").collect()}
    _alter(spark, f"{qualified} ADD IF NOT EXISTS", sorted(held - shown), " ")
    _alter(spark, f"{qualified} DROP IF EXISTS", sorted(shown - held), ", ")
    spark.catalog.refreshTable(table)
    return spark.table(table)
