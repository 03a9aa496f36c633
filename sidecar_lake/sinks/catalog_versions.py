"""A published catalog whose readers see one whole version at a time.

Every version is an external table partitioned by date. A new version takes
over the partitions that do not change and points the others to newly written
folders, so files that someone may still be reading are never touched. Readers
use a view; replacing the view switches all of them to the next version at
once. Earlier versions stay readable under their own names.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sidecar_lake.schema import CLIP_ID_COLUMNS, DETECTION_COLUMNS, DETECTIONS
from sidecar_lake.sinks.catalog_table import column_ddl, register_catalog
from sidecar_lake.sources.catalog import read_detections

_PARTITIONS_PER_STATEMENT = 500


@dataclass
class CatalogVersions:
    """The versions of one catalog root, published as the view ``name`` (``database.view``).

    With ``start`` the view leaves out earlier dates, as those of devices that
    lost their clock. The catalog takes one writer at a time.
    """

    spark: SparkSession
    root: str
    name: str
    start: date | None = None

    def table(self, version: int) -> str:
        """Name of the table that holds one version."""
        return f"{self.name}_v{version}"

    def _property(self, key: str) -> int | None:
        """A number noted on the view; null without the view or the note."""
        if not self.spark.catalog.tableExists(self.name):
            return None
        notes = {row.key: row.value for row in self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()}
        return int(notes[key]) if notes.get(key) else None

    def latest(self) -> int | None:
        """The published version; null before the first."""
        return self._property("version")

    def read(self, version: int) -> DataFrame:
        """All rows of a version, whatever date the published view starts with."""
        return self.spark.table(self.table(version)).select(*DETECTION_COLUMNS)

    def _publish(self, version: int, run_from: int | str) -> None:
        since = f" WHERE date >= DATE'{self.start.isoformat()}'" if self.start else ""
        notes = f"'version' = '{version}', 'run_from' = '{run_from}'"
        columns = ", ".join(f"`{name}`" for name in DETECTION_COLUMNS)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} TBLPROPERTIES ({notes}) AS SELECT {columns} FROM {self.table(version)}{since}")

    def begin_run(self) -> int:
        """The version that a run starts from: the published one, or the one that an interrupted run started from.

        The first run publishes the catalog folder as it is, as version 0. From
        then on that folder is only read.
        """
        latest = self.latest()
        if latest is None:
            register_catalog(self.spark, self.root, self.table(0))
            self._publish(0, "")
            return 0
        interrupted = self._property("run_from")
        return latest if interrupted is None else interrupted

    def end_run(self) -> None:
        """Note that the run is complete."""
        self.spark.sql(f"ALTER VIEW {self.name} SET TBLPROPERTIES ('run_from' = '')")

    def _locations(self, version: int) -> dict[str, str]:
        """Folder of every date's partition."""
        state = self.spark._jsparkSession.sessionState()
        table = state.sqlParser().parseTableIdentifier(self.table(version))
        found = state.catalog().listPartitions(table, self.spark._jvm.scala.Option.empty()).iterator()
        locations = {}
        while found.hasNext():
            partition = found.next()
            locations[partition.spec().apply("date")] = partition.location().toString()
        return locations

    def commit(self, version: int, rows: DataFrame, dates: list[date], run_from: int) -> None:
        """Publish ``version``: the one before it, with ``rows`` as the whole content of ``dates``.

        Dates left without rows are gone from it. A version that is published
        already stays as it is, so an interrupted run can be repeated.
        """
        if version <= self.latest():
            return
        folder = f"{self.root.rstrip('/')}/_versions/{version}-{uuid.uuid4().hex[:12]}"
        spread = rows.select(*DETECTION_COLUMNS).hint("rebalance", "date").sortWithinPartitions("date", *CLIP_ID_COLUMNS)
        spread.write.partitionBy("date").parquet(folder)
        filled = [r.date for r in read_detections(self.spark, folder).select("date").distinct().collect()]
        replaced = {day.isoformat() for day in dates}
        locations = {day: path for day, path in self._locations(version - 1).items() if day not in replaced}
        locations |= {day.isoformat(): f"{folder}/date={day.isoformat()}" for day in filled}
        # Only an interrupted run leaves a table behind that was never published. Dropping it deletes no files.
        table = self.table(version)
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self.spark.sql(f"CREATE TABLE {table} ({column_ddl(DETECTIONS)}) USING parquet PARTITIONED BY (date) LOCATION '{folder}'")
        clauses = [f"PARTITION (date = '{day}') LOCATION '{path}'" for day, path in sorted(locations.items())]
        for i in range(0, len(clauses), _PARTITIONS_PER_STATEMENT):
            self.spark.sql(f"ALTER TABLE {table} ADD {' '.join(clauses[i : i + _PARTITIONS_PER_STATEMENT])}")
        self._publish(version, run_from)

    def changes(self, first: int, last: int) -> DataFrame:
        """Rows, clips, and added and removed rows of every date in each version from ``first`` to ``last``.

        Equal rows match as often as both versions hold them. ``published``
        tells whether the view shows rows of the date in that version.
        """
        numbers = range(first, last + 1)
        stacked = None
        for i in numbers:
            own = self.read(i).withColumn("version", F.lit(i))
            stacked = own if stacked is None else stacked.union(own)
        held = stacked.groupBy(*DETECTION_COLUMNS).agg(*[F.count_if(F.col("version") == i).alias(f"rows_{i}") for i in numbers])
        sums = [F.sum(f"rows_{i}").alias(f"rows_{i}") for i in numbers]
        for i in numbers[1:]:
            gain = F.col(f"rows_{i}") - F.col(f"rows_{i - 1}")
            sums += [F.sum(F.greatest(gain, F.lit(0))).alias(f"added_{i}"), F.sum(F.greatest(-gain, F.lit(0))).alias(f"removed_{i}")]
        clips = held.groupBy(*CLIP_ID_COLUMNS, "date").agg(*sums)
        names = [name for name in clips.columns if name not in (*CLIP_ID_COLUMNS, "date")]
        days = clips.groupBy("date").agg(
            *[F.sum(name).alias(name) for name in names], *[F.count_if(F.col(f"rows_{i}") > 0).alias(f"clips_{i}") for i in numbers]
        )
        none = F.lit(0).cast("long")
        count = lambda kind, i: (F.col(f"{kind}_{i}") if i > first else none).cast("long")
        shown = F.col("date") >= F.lit(self.start) if self.start else F.lit(True)
        entries = [
            F.struct(
                F.lit(i).alias("version"),
                F.col(f"rows_{i}").cast("long").alias("rows"),
                F.col(f"clips_{i}").alias("clips"),
                count("added", i).alias("added_rows"),
                count("removed", i).alias("removed_rows"),
                ((F.col(f"rows_{i}") > 0) & shown).alias("published"),
            )
            for i in numbers
        ]
        listed = days.select("date", F.inline(F.array(*entries)))
        return listed.where((F.col("rows") > 0) | (F.col("removed_rows") > 0)).select("version", "date", "rows", "clips", "added_rows", "removed_rows", "published")
