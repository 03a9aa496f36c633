"""Detection lake: a Spark engine for the detections edge cameras record beside video clips.

Sidecar files of key-length-value packets are decoded in parallel into a typed,
date-partitioned Parquet catalog, kept current by an idempotent batch or
streaming sync backed by a ledger of processed files, and searched by tier,
class and time.
"""

__version__ = "0.1.0"
