"""The sidecar wire format, for one file or one packet at a time.

A sidecar is packets laid end to end with no file header. A packet is a
2-byte big-endian payload length followed by triplets of a 1-byte tag, a
1-byte length and the value. These helpers run inside Spark tasks (called from
Arrow batch functions); Spark partitions the files and shuffles the results.
"""

from __future__ import annotations

import math
import struct

# Tags of the wire format, with the field each carries.
TAG_FRAME_ID = 0x01  # uint32
TAG_TIMESTAMP = 0x02  # UTF-8 ISO 8601 text
TAG_TRACK_ID = 0x03  # uint32
TAG_CLASS_NAME = 0x04  # UTF-8
TAG_CONFIDENCE = 0x05  # float32
TAG_X1 = 0x06  # float32
TAG_Y1 = 0x07  # float32
TAG_X2 = 0x08  # float32
TAG_Y2 = 0x09  # float32
TAG_SESSION_ID = 0x0A  # UTF-8
TAG_CLIP_ID = 0x0B  # UTF-8

# Field positions in a decoded packet tuple, in schema order.
FIELD_ORDER = (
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
)
_TAG_SLOT = {
    TAG_SESSION_ID: 0,
    TAG_CLIP_ID: 1,
    TAG_FRAME_ID: 2,
    TAG_TIMESTAMP: 3,
    TAG_TRACK_ID: 4,
    TAG_CLASS_NAME: 5,
    TAG_CONFIDENCE: 6,
    TAG_X1: 7,
    TAG_Y1: 8,
    TAG_X2: 9,
    TAG_Y2: 10,
}

# Decode error reasons, in the words the quarantine table uses.
UNREADABLE = "unreadable"
TRUNCATED_HEADER = "truncated_header"
TRUNCATED_PAYLOAD = "truncated_payload"
BAD_WIDTH = "bad_width"
BAD_UTF8 = "bad_utf8"
OVERRUN = "overrun"

# Big-endian layouts of the wire's numbers.
_U32 = ">I"
_F32 = ">f"
_U16 = ">H"

# Quiet NaN bits written for a NaN float, and the float whose float32 they are.
NAN_BITS = b"\x7f\xc0\x00\x00"
_NAN = struct.unpack(">f", NAN_BITS)[0]
# Largest finite float32; anything above rounds to infinity.
_F32_MAX = 3.4028235677973366e38


class DecodedFile:
    """Packets decoded from one file and the first error, if any.

    ``packets`` holds every packet decoded before the error as tuples of
    ``(packet_no, *FIELD_ORDER values, repeated_tags, unknown_tags)``.
    ``error_packet`` is the 0-based index of the packet holding the error.
    """

    __slots__ = ("packets", "error", "error_packet")

    def __init__(self, error: str | None = None) -> None:
        self.packets: list[tuple] = []
        self.error = error
        self.error_packet: int | None = None


# What each tag byte carries: 0 unknown, 1 unsigned integer, 2 float, 3 text.
_KIND = [0] * 256
for _tag in (TAG_FRAME_ID, TAG_TRACK_ID):
    _KIND[_tag] = 1
for _tag in (TAG_CONFIDENCE, TAG_X1, TAG_Y1, TAG_X2, TAG_Y2):
    _KIND[_tag] = 2
for _tag in (TAG_TIMESTAMP, TAG_CLASS_NAME, TAG_SESSION_ID, TAG_CLIP_ID):
    _KIND[_tag] = 3
# Position of each known tag's field in a decoded packet (-1 for unknown tags).
_SLOT = [-1] * 256
for _tag, _slot in _TAG_SLOT.items():
    _SLOT[_tag] = _slot


# Letters of the struct layout for a value of each kind; text has its length in front.
_LETTER = {1: "I", 2: "f", 3: "s"}


def _layout(data: bytes, start: int, end: int) -> tuple[struct.Struct, tuple] | None:
    """How to read a packet with all fields in the encoder's order in one call.

    Gives the payload's layout and its tag and length bytes; None for any
    other packet. The packet must have been decoded without error.
    """
    parts: list[str] = []
    heads: list[bytes] = []
    while start < end:
        tag, size = data[start], data[start + 1]
        if _SLOT[tag] != len(heads):
            return None
        kind = _KIND[tag]
        parts.append(f"2s{size if kind == 3 else ''}{_LETTER[kind]}")
        heads.append(data[start : start + 2])
        start += 2 + size
    return (struct.Struct(">" + "".join(parts)), tuple(heads)) if len(heads) == len(FIELD_ORDER) else None


def _read_alike(layout: tuple[struct.Struct, tuple], data: bytes, start: int) -> tuple | None:
    """The fields of a packet laid out like an earlier one; None if it is not or holds invalid text."""
    read = layout[0].unpack_from(data, start)
    if read[::2] != layout[1]:
        return None
    session, clip, frame, time, track, name, *reals = read[1::2]
    try:
        return (
            session.decode(), clip.decode(), frame, time.decode(), track, name.decode(),
            *[round(real, 4) for real in reals],
        )
    except UnicodeDecodeError:
        return None


def decode_file(data: bytes) -> DecodedFile:
    """Decode a whole sidecar; an empty file has no packets and no error.

    Floats are returned rounded to 4 decimals, ties to even. Unknown tags are
    skipped and a repeated tag keeps its last value. A truncated header or
    payload, a numeric value that is not 4 bytes, invalid UTF-8 and a triplet
    running past its packet's end are errors.

    Packets of a file are mostly laid out alike, so each is first read by the
    layout of the last packet of its length; only others are read tag by tag.
    """
    out = DecodedFile()
    data = bytes(data)
    end_of_file = len(data)
    kind_of = _KIND
    slot_of = _SLOT
    unpack_from = struct.unpack_from
    packets = out.packets
    pos = 0
    packet_no = 0
    layouts: dict[int, tuple | None] = {}
    while pos < end_of_file:
        if end_of_file - pos < 2:
            out.error, out.error_packet = TRUNCATED_HEADER, packet_no
            return out
        end = pos + 2 + ((data[pos] << 8) | data[pos + 1])
        pos += 2
        if end > end_of_file:
            out.error, out.error_packet = TRUNCATED_PAYLOAD, packet_no
            return out
        begin = pos
        layout = layouts.get(end - begin)
        fields = _read_alike(layout, data, begin) if layout else None
        if fields is not None:
            packets.append((packet_no, *fields, False, False))
            packet_no += 1
            pos = end
            continue
        values: list = [None] * 11
        seen = 0
        repeated = False
        unknown = False
        while pos < end:
            if end - pos < 2:
                out.error, out.error_packet = OVERRUN, packet_no
                return out
            tag = data[pos]
            size = data[pos + 1]
            start = pos + 2
            pos = start + size
            if pos > end:
                out.error, out.error_packet = OVERRUN, packet_no
                return out
            kind = kind_of[tag]
            if kind == 0:
                unknown = True
                # Bits above those of the known fields tell unknown tags apart.
                repeated |= bool(seen >> 16 + tag & 1)
                seen |= 1 << 16 + tag
                continue
            slot = slot_of[tag]
            bit = 1 << slot
            if seen & bit:
                repeated = True
            seen |= bit
            if kind == 3:
                try:
                    values[slot] = data[start:pos].decode("utf-8")
                except UnicodeDecodeError:
                    out.error, out.error_packet = BAD_UTF8, packet_no
                    return out
            elif size != 4:
                out.error, out.error_packet = BAD_WIDTH, packet_no
                return out
            elif kind == 1:
                values[slot] = unpack_from(_U32, data, start)[0]
            else:
                # Widened to a double and rounded to 4 decimals, ties to even;
                # NaN, infinities and -0.0 keep their sign.
                values[slot] = round(unpack_from(_F32, data, start)[0], 4)
        packets.append((packet_no, *values, repeated, unknown))
        packet_no += 1
        layouts[end - begin] = _layout(data, begin, end)
    return out


def encode_packet(
    session_id: str,
    clip_id: str,
    frame_id: int,
    timestamp: str,
    track_id: int,
    class_name: str,
    confidence: float,
    x1: float,
    y1: float,
    x2: float,
    y2: float,
) -> bytes:
    """One packet with all 11 fields, in the fixed order the encoder writes.

    Integers are unsigned 32-bit and reals the nearest float32, both
    big-endian; text is UTF-8 and may be at most 255 bytes. NaN is written as
    the quiet NaN 0x7FC00000 whatever its sign or payload.
    """
    texts = [v.encode("utf-8") for v in (session_id, clip_id, timestamp, class_name)]
    for tag, raw in zip((TAG_SESSION_ID, TAG_CLIP_ID, TAG_TIMESTAMP, TAG_CLASS_NAME), texts):
        if len(raw) > 255:
            raise ValueError(f"value of tag 0x{tag:02X} is {len(raw)} bytes; at most 255 fit")
    sid, cid, ts, cls = texts
    reals = [_NAN if math.isnan(v) else v for v in (confidence, x1, y1, x2, y2)]
    layout = (
        f">2B{len(sid)}s2B{len(cid)}s2BI2B{len(ts)}s2BI2B{len(cls)}s"
        "2Bf2Bf2Bf2Bf2Bf"
    )
    values = (
        TAG_SESSION_ID, len(sid), sid,
        TAG_CLIP_ID, len(cid), cid,
        TAG_FRAME_ID, 4, frame_id,
        TAG_TIMESTAMP, len(ts), ts,
        TAG_TRACK_ID, 4, track_id,
        TAG_CLASS_NAME, len(cls), cls,
        TAG_CONFIDENCE, 4, reals[0],
        TAG_X1, 4, reals[1],
        TAG_Y1, 4, reals[2],
        TAG_X2, 4, reals[3],
        TAG_Y2, 4, reals[4],
    )
    try:
        payload = struct.pack(layout, *values)
    except OverflowError:
        # A real beyond the float32 range: its nearest float32 is an infinity.
        clipped = [math.copysign(math.inf, v) if abs(v) > _F32_MAX else v for v in reals]
        payload = struct.pack(layout, *values[:18], *_interleave(clipped))
    return struct.pack(_U16, len(payload)) + payload


def _interleave(reals: list[float]) -> list:
    tags = (TAG_CONFIDENCE, TAG_X1, TAG_Y1, TAG_X2, TAG_Y2)
    out: list = []
    for tag, value in zip(tags, reals):
        out += [tag, 4, value]
    return out
