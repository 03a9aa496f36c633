"""Decoding clip sidecars into packets and typed detection rows.

Packets of a file must be read in order (each offset depends on the one
before), so parallelism is across files: ``mapInArrow`` turns each file row
into one row holding an array of its packets, plus the file's decode error.
The same pass rounds floats, types each packet (its UTC time and first
problem) and decides on the whole file, since a file is accepted or rejected as a
unit; narrowing and exploding into rows then run as JVM column expressions. A
file's packets never leave the task that decoded them, so deciding whether a
whole clip is accepted needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sidecar_lake.functions import klv
from sidecar_lake.functions.keys import clip_key_parts
from sidecar_lake.functions.timestamps import iso_to_utc_micros, utc_date
from sidecar_lake.schema import (
    DETECTION_COLUMNS,
    FLOAT_FIELDS,
    INT32_MAX,
    PACKET,
    PACKET_FIELDS,
    RAW_PREFIX,
)

_DECODE_FIELDS = [
    T.StructField("decode_error", T.StringType()),
    T.StructField("error_packet", T.IntegerType()),
    T.StructField("problem", T.StringType()),
    T.StructField("problem_packet", T.IntegerType()),
    T.StructField("packets", T.ArrayType(PACKET)),
]

_ARROW_PACKET = pa.struct(
    [
        pa.field("packet_no", pa.int32()),
        pa.field("session_id", pa.string()),
        pa.field("clip_id", pa.string()),
        pa.field("frame_id", pa.int64()),
        pa.field("timestamp", pa.string()),
        pa.field("track_id", pa.int64()),
        pa.field("class_name", pa.string()),
        pa.field("confidence", pa.float64()),
        pa.field("x1", pa.float64()),
        pa.field("y1", pa.float64()),
        pa.field("x2", pa.float64()),
        pa.field("y2", pa.float64()),
        pa.field("repeated_tags", pa.bool_()),
        pa.field("unknown_tags", pa.bool_()),
        pa.field("ts_utc", pa.timestamp("us", tz="UTC")),
    ]
)
# Positions in a decoded packet tuple (see klv.decode_file).
_TIMESTAMP = 4
_FRAME_ID = 3
_FIELDS = slice(1, 12)


def packet_problem(packet: tuple, ts_utc: int | None) -> str | None:
    """Why a decoded packet cannot become a catalog row, or None if it can.

    Checked in order: absent timestamp, timestamp that is not valid ISO 8601,
    any other absent field, and a frame number beyond the INT range.
    """
    if packet[_TIMESTAMP] is None:
        return "missing_field"
    if ts_utc is None:
        return "bad_timestamp"
    if None in packet[_FIELDS]:
        return "missing_field"
    if packet[_FRAME_ID] > INT32_MAX:
        return "frame_id_range"
    return None


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function: replace ``content`` by each file's typed packets and verdict."""
    for batch in batches:
        contents = batch.column("content").to_pylist()
        # Packets of one frame share their time text, so parse each text once.
        times: dict[str, int | None] = {}
        columns = [[] for _ in _ARROW_PACKET]
        offsets = [0]
        verdicts: list[list] = [[], [], [], []]
        for data in contents:
            decoded = klv.DecodedFile(error=klv.UNREADABLE) if data is None else klv.decode_file(data)
            problem = problem_packet = None
            for packet in decoded.packets:
                text = packet[_TIMESTAMP]
                if text is None:
                    ts = None
                elif text in times:
                    ts = times[text]
                else:
                    ts = times[text] = iso_to_utc_micros(text)
                if problem is None:
                    problem = packet_problem(packet, ts)
                    if problem is not None:
                        problem_packet = packet[0]
                columns[-1].append(ts)
            for column, values in zip(columns, zip(*decoded.packets)):
                column.extend(values)
            if problem is None and decoded.error is not None:
                problem, problem_packet = decoded.error, decoded.error_packet
            offsets.append(len(columns[-1]))
            for column, value in zip(verdicts, (decoded.error, decoded.error_packet, problem, problem_packet)):
                column.append(value)
        struct = pa.StructArray.from_arrays(
            [pa.array(values, type=field.type) for values, field in zip(columns, _ARROW_PACKET)],
            fields=list(_ARROW_PACKET),
        )
        packets = pa.ListArray.from_arrays(pa.array(offsets, type=pa.int32()), struct)
        keep = [name for name in batch.schema.names if name != "content"]
        arrays = [batch.column(name) for name in keep] + [
            pa.array(verdicts[0], type=pa.string()),
            pa.array(verdicts[1], type=pa.int32()),
            pa.array(verdicts[2], type=pa.string()),
            pa.array(verdicts[3], type=pa.int32()),
            packets,
        ]
        names = keep + ["decode_error", "error_packet", "problem", "problem_packet", "packets"]
        yield pa.RecordBatch.from_arrays(arrays, names=names)


def decode_files(files: DataFrame) -> DataFrame:
    """Decode each file and decide whether it is accepted; one row per file.

    Output: the file's other columns, then ``decode_error`` and
    ``error_packet`` (the first decode error), ``problem`` and
    ``problem_packet`` (the first problem in file order, where a packet's
    decode error comes before its typing problems; null when the file is
    accepted) and ``packets``, every packet read before the first decode
    error with absent fields null and ``ts_utc``, the UTC instant of its
    timestamp. An empty file has no packets and is accepted; null content was
    not read, which is a decode error without a packet.
    """
    out = T.StructType([f for f in files.schema.fields if f.name != "content"] + _DECODE_FIELDS)
    return files.mapInArrow(_decode_batches, out)


def packet_rows(decoded: DataFrame) -> DataFrame:
    """One row per packet of every file that decodes without error.

    Columns: key, packet_no and the 11 fields; the decoder has rounded the
    floats to 4 decimals.
    """
    ok = decoded.where(F.col("decode_error").isNull())
    exploded = ok.select("key", F.inline("packets"))
    return exploded.select("key", "packet_no", *PACKET_FIELDS)


def detection_rows(typed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 13 typed catalog columns for every packet of each accepted file.

    ``tier`` comes from the file's key; ``session_id`` and ``clip_id`` come
    from the packets and are never compared with the key. Repeated packets
    stay repeated rows; the rounded floats are narrowed to FLOAT. Columns
    named in ``keep`` (such as ``key``) are carried along in front.
    """
    accepted = typed.where(F.col("problem").isNull())
    exploded = accepted.select(*keep, "tier", F.explode("packets").alias("p"))
    p = F.col("p")
    values = {
        "session_id": p["session_id"],
        "clip_id": p["clip_id"],
        "tier": F.col("tier"),
        "frame_id": p["frame_id"].cast("int"),
        "timestamp": p["ts_utc"],
        "track_id": p["track_id"],
        "class_name": p["class_name"],
        "date": utc_date(p["ts_utc"]),
    }
    for name in FLOAT_FIELDS:
        values[name] = p[name].cast("float")
    return exploded.select(*keep, *[values[c].alias(c) for c in DETECTION_COLUMNS])


def rejected_files(typed: DataFrame) -> DataFrame:
    """Files that cannot become catalog rows: key, error and packet index."""
    return typed.where(F.col("problem").isNotNull()).select(
        "key", F.col("problem").alias("error"), F.col("problem_packet").cast("int").alias("packet_no")
    )


def decode_errors(decoded: DataFrame) -> DataFrame:
    """Files that fail to decode, by key, with their error and packet index."""
    return decoded.where(F.col("decode_error").isNotNull()).select(
        "key", F.col("decode_error").alias("error"), F.col("error_packet").alias("packet_no")
    )


def packet_field_audit(typed: DataFrame) -> DataFrame:
    """Per file that decodes without error: packets lacking fields or bad times."""
    ok = typed.where(F.col("decode_error").isNull())

    def count(pred) -> Column:
        return F.size(F.filter("packets", pred)).cast("long")

    def incomplete(p: Column) -> Column:
        missing = F.lit(False)
        for name in PACKET_FIELDS:
            missing = missing | p[name].isNull()
        return missing

    return ok.select(
        "key",
        F.size("packets").cast("long").alias("packets"),
        count(incomplete).alias("incomplete_packets"),
        count(lambda p: p["track_id"].isNull()).alias("missing_track_id"),
        count(lambda p: p["timestamp"].isNotNull() & p["ts_utc"].isNull()).alias("bad_timestamps"),
        count(lambda p: p["repeated_tags"]).alias("repeated_tags"),
        count(lambda p: p["unknown_tags"]).alias("unknown_tags"),
    )


def clip_identity_mismatch(decoded: DataFrame, prefix: str = RAW_PREFIX) -> DataFrame:
    """Packets naming another session or clip than the key they were uploaded under."""
    parts = clip_key_parts(F.col("key"), prefix)
    ok = decoded.where(F.col("decode_error").isNull()).select(
        "key",
        parts.session_id.alias("key_session_id"),
        parts.clip_stem.alias("key_clip_stem"),
        F.explode("packets").alias("p"),
    )
    rows = ok.select(
        "key",
        "key_session_id",
        "key_clip_stem",
        F.col("p.session_id").alias("packet_session_id"),
        F.col("p.clip_id").alias("packet_clip_id"),
    ).where(
        F.col("packet_session_id").isNotNull()
        & F.col("packet_clip_id").isNotNull()
        & (
            (F.col("packet_session_id") != F.col("key_session_id"))
            | (F.col("packet_clip_id") != F.col("key_clip_stem"))
        )
    )
    return rows.groupBy("key", "key_session_id", "key_clip_stem", "packet_session_id", "packet_clip_id").agg(
        F.count(F.lit(1)).alias("packets")
    )


def clip_capture_end(typed: DataFrame) -> DataFrame:
    """Per accepted file with rows: the latest capture time of its packets.

    Columns: key, captured_until, and ``modified_at`` when the input has it.
    """
    accepted = typed.where(F.col("problem").isNull() & (F.size("packets") > 0))
    extra = ["modified_at"] if "modified_at" in accepted.columns else []
    latest = F.array_max(F.transform("packets", lambda p: p["ts_utc"]))
    return accepted.select("key", latest.alias("captured_until"), *extra)
