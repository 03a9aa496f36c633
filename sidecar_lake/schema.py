"""Schemas and fixed values of the detection lake.

Everything that must agree between the decoder, the encoder, the catalog and
the searches lives here, so a change of layout is made in one place.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The catalog: one row per detection per frame, partitioned by the UTC date.
DETECTIONS = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("clip_id", T.StringType()),
        T.StructField("tier", T.StringType()),
        T.StructField("frame_id", T.IntegerType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("track_id", T.LongType()),
        T.StructField("class_name", T.StringType()),
        T.StructField("confidence", T.FloatType()),
        T.StructField("x1", T.FloatType()),
        T.StructField("y1", T.FloatType()),
        T.StructField("x2", T.FloatType()),
        T.StructField("y2", T.FloatType()),
        T.StructField("date", T.DateType()),
    ]
)
DETECTION_COLUMNS = [f.name for f in DETECTIONS.fields]
# A clip is identified by its packet ids plus the tier folder it came from.
CLIP_ID_COLUMNS = ["session_id", "clip_id", "tier"]

# Clip summary columns, the result of every clip search.
CLIP_SUMMARY_COLUMNS = [
    "session_id",
    "clip_id",
    "tier",
    "started_at",
    "ended_at",
    "detections",
    "peak_confidence",
    "classes",
    "ts_key",
]

# Objects of the raw area as a table: key, length, upload time and bytes.
RAW_OBJECTS = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# The ledger as text lines of its JSON Lines objects.
LEDGER_LINES = T.StructType(
    [
        T.StructField("manifest", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# Detections waiting on the edge to be encoded into sidecars.
EDGE_DETECTIONS = T.StructType(
    [
        T.StructField("frame_id", T.LongType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("clip_id", T.StringType()),
        T.StructField("tier", T.StringType()),
        T.StructField("track_id", T.LongType()),
        T.StructField("class_name", T.StringType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("bbox", T.ArrayType(T.DoubleType())),
    ]
)

# One record per sync run: its listing, the ledger objects and the catalog files that it wrote.
SYNC_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("listed", T.LongType()),
        T.StructField("ledger_objects", T.ArrayType(T.StringType())),
        T.StructField(
            "files",
            T.ArrayType(T.StructType([T.StructField("path", T.StringType()), T.StructField("rows", T.LongType())])),
        ),
    ]
)

# Sidecars that sync runs rejected, one row per run and sidecar.
QUARANTINE_LOG = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("packet_no", T.IntegerType()),
        T.StructField("failed_at", T.TimestampType()),
    ]
)

# One decoded packet, every field nullable; the wire carries unsigned 32-bit
# integers, so they widen to BIGINT, and floats widen to DOUBLE.
PACKET = T.StructType(
    [
        T.StructField("packet_no", T.IntegerType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("clip_id", T.StringType()),
        T.StructField("frame_id", T.LongType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("track_id", T.LongType()),
        T.StructField("class_name", T.StringType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("x1", T.DoubleType()),
        T.StructField("y1", T.DoubleType()),
        T.StructField("x2", T.DoubleType()),
        T.StructField("y2", T.DoubleType()),
        # Audit facts about the packet's triplets.
        T.StructField("repeated_tags", T.BooleanType()),
        T.StructField("unknown_tags", T.BooleanType()),
        # UTC instant of the timestamp text; null when absent or not ISO 8601.
        T.StructField("ts_utc", T.TimestampType()),
    ]
)
PACKET_FIELDS = [
    "session_id",
    "clip_id",
    "frame_id",
    "timestamp",
    "track_id",
    "class_name",
    "confidence",
    "x1",
    "y1",
    "x2",
    "y2",
]
FLOAT_FIELDS = ["confidence", "x1", "y1", "x2", "y2"]

# Tier names with a meaning of their own.
NEAR_MISSES = "near_misses"
HITS = "hits"

# Default prefix of the raw area and the suffixes of its objects.
RAW_PREFIX = "raw/"
SIDECAR_SUFFIX = ".klv"
VIDEO_SUFFIX = ".ts"
SUMMARY_NAME = "session_summary.json"

# Largest value of a frame_id column (INT) and of a wire integer (uint32).
INT32_MAX = 2**31 - 1
UINT32_MAX = 2**32 - 1
# Longest text value a triplet can carry, in UTF-8 bytes.
MAX_TEXT_BYTES = 255

# Column types a published catalog table may hold.
PUBLISHABLE_TYPES = (
    T.StringType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.TimestampType,
    T.DateType,
)
