"""The ledger of processed clip keys, stored as JSON Lines objects.

Each non-blank line is one JSON object with a text ``key`` and an ISO
``processed_at``; field order and extra fields do not matter and JSON escapes
are decoded. The ledger is append-only, so its key set is the distinct union
of all objects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sidecar_lake import schema
from sidecar_lake.functions.timestamps import with_iso_utc

# A line holding nothing but white space.
_BLANK = r"^\s*$"


def parse_ledger(lines: DataFrame) -> DataFrame:
    """Ledger records: manifest, line_no, key, processed_at (UTC).

    Blank lines are skipped. A non-blank line that is not a JSON object with a
    text key fails the job and names its ledger object.

    Each line is parsed once into a variant; the fields come out through a
    generator, which keeps the optimizer from copying the parse into
    predicates it infers on ``key`` (for example from a join).
    """
    blank = F.regexp_like(F.col("line"), F.lit(_BLANK))
    docs = lines.where(~blank).select("manifest", "line_no", F.try_parse_json("line").alias("doc"))
    doc = F.col("doc")
    key_type = F.schema_of_variant(F.try_variant_get(doc, "$.key", "variant"))
    good = F.coalesce(F.schema_of_variant(doc).startswith("OBJECT") & (key_type == "STRING"), F.lit(False))
    key = F.when(good, F.try_variant_get(doc, "$.key", "string")).otherwise(
        F.raise_error(F.concat(F.lit("malformed ledger line in "), F.coalesce("manifest", F.lit("?"))))
    )
    record = F.struct(key.alias("key"), F.try_variant_get(doc, "$.processed_at", "string").alias("_text"))
    parsed = docs.select("manifest", "line_no", F.inline(F.array(record)))
    return with_iso_utc(parsed, "_text", "processed_at").drop("_text")


def ledger_keys(lines: DataFrame) -> DataFrame:
    """The set of processed keys, each key once however often it was marked."""
    return parse_ledger(lines).select("key").distinct()


def object_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files that hold a ledger, none of them read; a missing ledger has none."""
    return lines_from_files(spark, path).inputFiles()


def lines_from_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Ledger objects stored in a folder or in the named files, as ledger lines; a missing ledger is empty.

    Line numbers are not recovered from files, which the key set does not need.
    """
    from pyspark.errors import AnalysisException

    try:
        text = spark.read.option("recursiveFileLookup", "true").text(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema.LEDGER_LINES)
        raise
    return text.select(
        F.col("_metadata.file_path").alias("manifest"),
        F.lit(None).cast("int").alias("line_no"),
        F.col("value").alias("line"),
    )
