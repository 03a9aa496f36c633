"""Property tests: random packets round-trip; both time parsers agree on random text."""

from __future__ import annotations

import math
import struct
from datetime import timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sidecar_lake.functions import klv
from sidecar_lake.functions.timestamps import iso_to_utc_micros, parse_iso_utc

text = st.text(min_size=0, max_size=40).filter(lambda s: len(s.encode("utf-8")) <= 255)
uint32 = st.integers(min_value=0, max_value=2**32 - 1)
real = st.floats(width=32, allow_nan=True, allow_infinity=True)


def f32(x: float) -> float:
    return struct.unpack(">f", struct.pack(">f", x))[0]


@settings(max_examples=300, deadline=None)
@given(text, text, uint32, text, uint32, text, real, real, real, real, real)
def test_packet_round_trip(sid, cid, frame, ts, track, cls, conf, x1, y1, x2, y2):
    packet = klv.encode_packet(sid, cid, frame, ts, track, cls, conf, x1, y1, x2, y2)
    decoded = klv.decode_file(packet * 2)
    assert decoded.error is None
    assert len(decoded.packets) == 2
    got = dict(zip(klv.FIELD_ORDER, decoded.packets[1][1:12]))
    assert (got["session_id"], got["clip_id"], got["timestamp"], got["class_name"]) == (sid, cid, ts, cls)
    assert (got["frame_id"], got["track_id"]) == (frame, track)
    for name, value in zip(("confidence", "x1", "y1", "x2", "y2"), (conf, x1, y1, x2, y2)):
        if math.isnan(value):
            assert math.isnan(got[name])
        else:
            assert got[name] == round(f32(value), 4)


@settings(max_examples=300, deadline=None)
@given(st.binary(max_size=64))
def test_decoder_never_crashes_on_random_bytes(data):
    decoded = klv.decode_file(data)
    assert (decoded.error is None) == (decoded.error_packet is None)
    if decoded.error is not None:
        assert decoded.error in {klv.TRUNCATED_HEADER, klv.TRUNCATED_PAYLOAD, klv.BAD_WIDTH, klv.BAD_UTF8, klv.OVERRUN}


def _near_iso():
    def digits(n):
        return st.text(alphabet="0123456789", min_size=n, max_size=n)

    return st.one_of(
        st.builds(
            lambda y, mo, d, sep, h, mi, s, fr, z: f"{y}-{mo}-{d}{sep}{h}:{mi}{s}{fr}{z}",
            digits(4), digits(2), digits(2), st.sampled_from(["T", " ", "t", "  "]), digits(2), digits(2),
            st.sampled_from(["", ":00", ":59", ":60", ":7"]),
            st.sampled_from(["", ".1", ".123456", ".1234567", ",5", "."]),
            st.sampled_from(["", "Z", "z", "+05:30", "-05:00", "+23:59", "+24:00", "-0500", "+05"]),
        ),
        st.builds(lambda a, b: f"{a}T{b}", digits(8), digits(6)),
        st.builds(lambda y, mo, d: f"{y}-{mo}-{d}", digits(4), digits(2), digits(2)),
        st.text(alphabet="0123456789-:T .Z+", max_size=30),
    )


@settings(
    max_examples=3,
    deadline=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.large_base_example, HealthCheck.too_slow],
)
@given(st.lists(_near_iso(), min_size=400, max_size=400))
def test_jvm_and_python_time_parsers_agree(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = df.select("text", parse_iso_utc(F.col("text")).alias("ts")).collect()
    for r in rows:
        micros = iso_to_utc_micros(r["text"])
        if r["ts"] is None:
            assert micros is None, r["text"]
        else:
            ts = r["ts"].replace(tzinfo=timezone.utc)
            assert micros == int(ts.timestamp()) * 1_000_000 + ts.microsecond, r["text"]
