"""What a stream wrote in each trigger, so that its result does not depend on how arrivals are grouped.

Several sidecars can hold rows of the same clip and date. A batch sync that
finds the clip-date absent writes the rows of all of them. A stream meets them
in different triggers, where the catalog already holds the rows of the first.
The log tells these apart from rows that were there before the stream or come
from an interrupted attempt of the same trigger: a clip-date takes further rows
only while the catalog holds exactly the rows logged by earlier triggers.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sidecar_lake.schema import CLIP_ID_COLUMNS

_SCHEMA = "trigger long, session_id string, clip_id string, tier string, written long, date date"


@dataclass
class WriteLog:
    """The log of one stream, seen from one of its triggers."""

    path: str
    trigger: int

    def closed(self, present: DataFrame, dates: list[date]) -> DataFrame:
        """Those of the clip-dates ``present`` in the catalog that take no further rows.

        ``present`` has the number of rows held as ``held``; ``dates`` are its dates.
        """
        clip_date = [*CLIP_ID_COLUMNS, "date"]
        try:
            logged = present.sparkSession.read.schema(_SCHEMA).parquet(self.path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            return present
        # A trigger that was repeated may have logged the same rows twice.
        earlier = logged.where(F.col("date").isin(dates) & (F.col("trigger") < self.trigger)).distinct()
        totals = earlier.groupBy(*clip_date).agg(F.sum("written").alias("logged"))
        return present.join(totals, clip_date, "left").where(~F.col("held").eqNullSafe(F.col("logged"))).drop("logged")

    def add(self, rows: DataFrame) -> None:
        """Log the rows that this trigger is about to write."""
        counts = rows.groupBy(*CLIP_ID_COLUMNS, "date").agg(F.count(F.lit(1)).alias("written"))
        logged = counts.select(F.lit(self.trigger).cast("long").alias("trigger"), *CLIP_ID_COLUMNS, "written", "date")
        logged.write.mode("append").partitionBy("date").parquet(self.path)
