"""What is known about every clip key, stored by key.

A sync has to know which keys are processed. The ledger answers that only as a
whole, and it grows with every run. This store holds the same facts, and the
failures, in Parquet buckets by key hash: a refresh reads only ledger objects
that it has not covered yet, and a lookup reads only the buckets of its keys.

Refreshes append what they learned, and records of one key are merged when
read. Merging takes minima, maxima and sets, so records appended twice, or in
another order, change nothing. Ledger objects count as covered only after their
records are stored, so an interrupted refresh is simply repeated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sidecar_lake.sources.ledger import ledger_keys, lines_from_files, object_files, parse_ledger

_FAILURE = "struct<run_id:bigint,failed_at:timestamp,error:string>"
_RECORDS = f"key string, processed boolean, first_processed_at timestamp, last_processed_at timestamp, failures array<{_FAILURE}>, bucket int"
FEWEST_BUCKETS = 16
KEYS_PER_BUCKET = 1_000_000


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def _merged(records: DataFrame) -> DataFrame:
    """One record per key."""
    return records.groupBy("key").agg(
        F.bool_or("processed").alias("processed"),
        F.min("first_processed_at").alias("first_processed_at"),
        F.max("last_processed_at").alias("last_processed_at"),
        F.array_distinct(F.flatten(F.collect_set("failures"))).alias("failures"),
    )


@dataclass
class ClipStates:
    """The store in one folder; it takes one writer at a time."""

    spark: SparkSession
    path: str

    def _version(self) -> tuple[str, int]:
        """Folder of the newest complete version and its number of buckets."""
        root = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        files = root.getFileSystem(self.spark._jsc.hadoopConfiguration())
        found = [s.getPath().getName() for s in files.listStatus(root)] if files.exists(root) else []
        done = [name for name in found if files.exists(self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}/covered/_SUCCESS"))]
        name = max(done, default=f"{0:08d}-{FEWEST_BUCKETS}")
        return f"{self.path}/{name}", int(name.split("-")[1])

    def _append(self, records: DataFrame, folder: str, buckets: int) -> None:
        bucket = F.pmod(F.xxhash64("key"), F.lit(buckets)).cast("int")
        dealt = records.withColumn("bucket", bucket).repartition("bucket").sortWithinPartitions("bucket", "key")
        dealt.write.mode("append").partitionBy("bucket").parquet(f"{folder}/records")

    def covered(self) -> DataFrame:
        """Names of the ledger objects whose records are stored, as ``manifest``."""
        return _read(self.spark, f"{self._version()[0]}/covered", "manifest string").distinct()

    def _add(self, lines: DataFrame, objects: DataFrame, failures: DataFrame | None = None) -> None:
        folder, buckets = self._version()
        records = parse_ledger(lines).groupBy("key").agg(
            F.lit(True).alias("processed"),
            F.min("processed_at").alias("first_processed_at"),
            F.max("processed_at").alias("last_processed_at"),
            F.array().cast(f"array<{_FAILURE}>").alias("failures"),
        )
        if failures is not None:
            never = F.lit(None).cast("timestamp")
            failed = failures.groupBy("key").agg(F.collect_list("failure").alias("failures"))
            records = records.unionByName(
                failed.select("key", F.lit(False).alias("processed"), never.alias("first_processed_at"), never.alias("last_processed_at"), "failures")
            )
        self._append(records, folder, buckets)
        objects.select("manifest").distinct().coalesce(1).write.mode("append").parquet(f"{folder}/covered")

    def refresh(self, lines: DataFrame, failures: DataFrame) -> None:
        """Add the ledger objects among ``lines`` and the ``failures`` that are not stored yet.

        ``failures`` has key, run_id, failed_at and error of rejected sidecars.
        """
        fresh = lines.join(self.covered(), "manifest", "left_anti")
        known = _read(self.spark, f"{self._version()[0]}/records", _RECORDS).select("key", F.explode("failures").alias("failure"))
        seen = failures.select("key", F.struct("run_id", "failed_at", "error").cast(_FAILURE).alias("failure")).distinct()
        same = F.col("a.key").eqNullSafe(F.col("b.key")) & F.col("a.failure").eqNullSafe(F.col("b.failure"))
        self._add(fresh, fresh, seen.alias("a").join(known.alias("b"), same, "left_anti"))

    def _new_objects(self, ledger: str) -> list[str]:
        """Files of a ledger folder that are not covered yet; names only, one or a few per sync run."""
        covered = {row.manifest for row in self.covered().collect()}
        return [name for name in object_files(self.spark, ledger) if name not in covered]

    def refresh_from_files(self, ledger: str) -> None:
        """Add the objects of a ledger folder that are not covered yet; no other object is read."""
        if fresh := self._new_objects(ledger):
            names = self.spark.createDataFrame([(name,) for name in fresh], "manifest string")
            self._add(lines_from_files(self.spark, fresh), names)

    def processed_keys(self, ledger: str, keys: DataFrame) -> DataFrame:
        """Those of ``keys`` that the ledger holds, also in objects not covered yet; writes nothing."""
        done = self.records(keys).where("processed").select("key")
        if fresh := self._new_objects(ledger):
            done = done.union(ledger_keys(lines_from_files(self.spark, fresh))).distinct()
        return done

    def records(self, keys: DataFrame | None = None) -> DataFrame:
        """One record per key; with ``keys`` (a column ``key``) only theirs, read from their buckets alone."""
        folder, buckets = self._version()
        stored = _read(self.spark, f"{folder}/records", _RECORDS)
        if keys is not None:
            bucket = F.pmod(F.xxhash64("key"), F.lit(buckets)).cast("int")
            needed = [row.bucket for row in keys.select(bucket.alias("bucket")).distinct().collect()]
            stored = stored.where(F.col("bucket").isin(needed)).join(keys.select("key"), "key", "left_semi")
        return _merged(stored)

    def compact(self) -> None:
        """Store one record per key again, in as many buckets as the keys need.

        Readers use the records as they were until the new ones are complete.
        """
        folder, _ = self._version()
        merged = self.records()
        buckets = max(FEWEST_BUCKETS, merged.count() // KEYS_PER_BUCKET)
        version = int(folder.rsplit("/", 1)[1].split("-")[0]) + 1
        target = f"{self.path}/{version:08d}-{buckets}"
        self._append(merged, target, buckets)
        self.covered().coalesce(1).write.mode("append").parquet(f"{target}/covered")


def describe(records: DataFrame) -> DataFrame:
    """Every key's processing times, number of failed runs and last failure."""
    failures = F.col("failures")
    last = F.array_max(F.transform(failures, lambda f: F.struct(f["failed_at"].alias("at"), f["run_id"].alias("run"))))
    runs = F.array_distinct(F.transform(F.filter(failures, lambda f: f["run_id"].isNotNull()), lambda f: f["run_id"]))
    at_last = F.filter(failures, lambda f: F.struct(f["failed_at"].alias("at"), f["run_id"].alias("run")).eqNullSafe(F.col("_last")))
    return records.withColumn("_last", last).select(
        "key",
        "processed",
        "first_processed_at",
        "last_processed_at",
        F.size(runs).cast("long").alias("failures"),
        F.col("_last.at").alias("last_failed_at"),
        F.array_min(F.transform(at_last, lambda f: f["error"])).alias("last_error"),
    )
