"""The sidecar wire format: hand-built byte vectors, errors and round trips.

The vectors are written out byte by byte from the format, independently of
the encoder, so a mistake made the same way in both directions still shows.
"""

from __future__ import annotations

import math

import pytest

from sidecar_lake.functions import klv
from sidecar_lake.operators import decode

# One complete packet: session s1, clip c1, frame 3, 2030-03-01T10:00:00Z,
# track 9, class car, confidence 0.25, box 8, 16, 24, 32.
COMPLETE = bytes.fromhex(
    "004D"
    "0A027331"
    "0B026331"
    "010400000003"
    "0214323033302D30332D30315431303A30303A30305A"
    "030400000009"
    "0403636172"
    "05043E800000"
    "060441000000"
    "070441800000"
    "080441C00000"
    "090442000000"
)


def fields(packet):
    return dict(zip(klv.FIELD_ORDER, packet[1:12]))


def test_complete_packet_decodes():
    out = klv.decode_file(COMPLETE)
    assert out.error is None
    assert len(out.packets) == 1
    assert fields(out.packets[0]) == {
        "session_id": "s1",
        "clip_id": "c1",
        "frame_id": 3,
        "timestamp": "2030-03-01T10:00:00Z",
        "track_id": 9,
        "class_name": "car",
        "confidence": 0.25,
        "x1": 8.0,
        "y1": 16.0,
        "x2": 24.0,
        "y2": 32.0,
    }


def test_encoder_writes_the_same_79_bytes():
    packet = klv.encode_packet("s1", "c1", 3, "2030-03-01T10:00:00Z", 9, "car", 0.25, 8, 16, 24, 32)
    assert packet == COMPLETE
    assert len(packet) == 79


@pytest.mark.parametrize(
    "hexdata, expected",
    [
        ("0011 010400000003 0403636172 05043E800000", {"frame_id": 3, "class_name": "car", "confidence": 0.25}),
        ("000A 6002ABCD 010400000005", {"frame_id": 5}),
        ("000C 010400000001 010400000002", {"frame_id": 2}),
        ("0006 0304FFFFFFFE", {"track_id": 4294967294}),
        ("0000", {}),
    ],
)
def test_sparse_unknown_repeated_and_large_values(hexdata, expected):
    out = klv.decode_file(bytes.fromhex(hexdata.replace(" ", "")))
    assert out.error is None
    got = {k: v for k, v in fields(out.packets[0]).items() if v is not None}
    assert got == expected


def test_audit_flags():
    unknown = klv.decode_file(bytes.fromhex("000A6002ABCD010400000005")).packets[0]
    repeated = klv.decode_file(bytes.fromhex("000C010400000001010400000002")).packets[0]
    assert unknown[-1] is True and unknown[-2] is False
    assert repeated[-2] is True and repeated[-1] is False


def test_empty_file_has_no_packets():
    out = klv.decode_file(b"")
    assert out.packets == [] and out.error is None


# Made-up broken packets, one per decode error.
@pytest.mark.parametrize(
    "hexdata, error",
    [
        ("07", klv.TRUNCATED_HEADER),
        ("0020010400", klv.TRUNCATED_PAYLOAD),
        ("000401020003", klv.BAD_WIDTH),
        ("00030401FF", klv.BAD_UTF8),
        # The triplet claims 4 bytes but its packet holds 3 after the header.
        ("0005010400000003", klv.OVERRUN),
        ("000101", klv.OVERRUN),
    ],
)
def test_errors(hexdata, error):
    out = klv.decode_file(bytes.fromhex(hexdata))
    assert out.error == error
    assert out.error_packet == 0


def test_error_in_second_packet_keeps_first():
    out = klv.decode_file(COMPLETE + bytes.fromhex("07"))
    assert out.error == klv.TRUNCATED_HEADER
    assert out.error_packet == 1
    assert len(out.packets) == 1


def test_text_limit_counts_bytes():
    ok = "a" * 255
    klv.encode_packet(ok, "c", 0, "t", 0, "car", 0.5, 0, 0, 1, 1)
    with pytest.raises(ValueError):
        klv.encode_packet("a" * 256, "c", 0, "t", 0, "car", 0.5, 0, 0, 1, 1)
    with pytest.raises(ValueError):
        klv.encode_packet("é" * 128, "c", 0, "t", 0, "car", 0.5, 0, 0, 1, 1)
    klv.encode_packet("é" * 127, "c", 0, "t", 0, "car", 0.5, 0, 0, 1, 1)


def test_nan_is_written_as_quiet_nan():
    packet = klv.encode_packet("s", "c", 0, "t", 0, "car", math.nan, 0, 0, 1, 1)
    assert klv.NAN_BITS in packet
    assert math.isnan(fields(klv.decode_file(packet).packets[0])["confidence"])


def _files(spark, rows):
    return spark.createDataFrame(rows, "key string, tier string, content binary")


def test_decode_in_spark_rounds_and_types(spark):
    tie = bytes.fromhex("000605043D000000")  # confidence 0.03125
    df = _files(spark, [("raw/s/hits/a.klv", "hits", bytearray(COMPLETE)), ("raw/s/hits/b.klv", "hits", bytearray(tie))])
    decoded = decode.decode_files(df)
    packets = {r["key"]: r for r in decode.packet_rows(decoded).collect()}
    assert packets["raw/s/hits/b.klv"]["confidence"] == 0.0312
    rows = decode.detection_rows(decoded).collect()
    assert len(rows) == 1
    row = rows[0]
    assert row["tier"] == "hits" and row["frame_id"] == 3 and str(row["date"]) == "2030-03-01"
    rejected = {r["key"]: (r["error"], r["packet_no"]) for r in decode.rejected_files(decoded).collect()}
    assert rejected == {"raw/s/hits/b.klv": ("missing_field", 0)}


def test_first_problem_in_file_order(spark):
    sparse = bytes.fromhex("0011010400000003040363617205043E800000")
    bad_time = klv.encode_packet("s", "c", 1, "03/01/2030 10:00:00", 1, "car", 0.5, 0, 0, 1, 1)
    big_frame = klv.encode_packet("s", "c", 2**31, "2030-03-01T10:00:00", 1, "car", 0.5, 0, 0, 1, 1)
    df = _files(
        spark,
        [
            ("raw/s/t/a.klv", "t", bytearray(COMPLETE + bad_time + sparse)),
            ("raw/s/t/b.klv", "t", bytearray(COMPLETE + big_frame)),
            ("raw/s/t/c.klv", "t", bytearray(COMPLETE + bytes.fromhex("07"))),
            ("raw/s/t/d.klv", "t", bytearray(sparse + bytes.fromhex("07"))),
            ("raw/s/t/e.klv", "t", bytearray(b"")),
        ],
    )
    got = {r["key"]: (r["error"], r["packet_no"]) for r in decode.rejected_files(decode.decode_files(df)).collect()}
    assert got == {
        "raw/s/t/a.klv": ("bad_timestamp", 1),
        "raw/s/t/b.klv": ("frame_id_range", 1),
        "raw/s/t/c.klv": ("truncated_header", 1),
        "raw/s/t/d.klv": ("missing_field", 0),
    }


def test_failing_file_gives_no_packet_rows(spark):
    df = _files(spark, [("raw/s/t/c.klv", "t", bytearray(COMPLETE + bytes.fromhex("07")))])
    decoded = decode.decode_files(df)
    assert decode.packet_rows(decoded).count() == 0
    assert [tuple(r) for r in decode.decode_errors(decoded).collect()] == [("raw/s/t/c.klv", "truncated_header", 1)]


def test_packets_table_function_in_sql(spark):
    from sidecar_lake.functions.sql import register_sql_functions

    register_sql_functions(spark)
    df = _files(
        spark,
        [("raw/s/t/a.klv", "t", bytearray(COMPLETE * 2)), ("raw/s/t/c.klv", "t", bytearray(COMPLETE + bytes.fromhex("07")))],
    )
    df.createOrReplaceTempView("sidecar_files")
    rows = spark.sql(
        "SELECT key, p.packet_no, p.frame_id, p.confidence, p.error "
        "FROM sidecar_files, LATERAL klv_packets(content) p ORDER BY key, packet_no"
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("raw/s/t/a.klv", 0, 3, 0.25, None),
        ("raw/s/t/a.klv", 1, 3, 0.25, None),
        ("raw/s/t/c.klv", 1, None, None, "truncated_header"),
    ]


def test_repeated_unknown_tag_counts_as_repeated():
    packet = klv.decode_file(bytes.fromhex("0006600101600102")).packets[0]
    assert packet[-1] is True and packet[-2] is True
