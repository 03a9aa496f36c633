"""SQL functions for ad-hoc queries over the raw area.

``klv_packets(content)`` is a table function: one output row per packet of a
sidecar, with absent fields null and floats rounded to 4 decimals, so SQL
users can write ``SELECT key, p.* FROM raw_objects, LATERAL klv_packets(content) p``.
A file that fails to decode yields no packet rows and one row whose ``error``
names the problem.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import udtf

from sidecar_lake.functions import klv

_RETURNS = (
    "packet_no int, session_id string, clip_id string, frame_id bigint, timestamp string, "
    "track_id bigint, class_name string, confidence double, x1 double, y1 double, x2 double, "
    "y2 double, error string"
)


@udtf(returnType=_RETURNS)
class KlvPackets:
    """Table function: the packets of one sidecar's bytes."""

    def eval(self, content: bytes):
        decoded = klv.decode_file(bytes(content or b""))
        if decoded.error is not None:
            yield (decoded.error_packet,) + (None,) * 11 + (decoded.error,)
            return
        for packet in decoded.packets:
            yield tuple(packet[:12]) + (None,)


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``klv_packets`` for use in ``spark.sql``."""
    from sidecar_lake.session import configure

    configure(spark)
    spark.udtf.register("klv_packets", KlvPackets)
