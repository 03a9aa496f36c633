"""Finding credentials in texts, confirmed by the structure of what they encode."""

from __future__ import annotations

import base64
import binascii
import json
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sidecar_lake.llm.frames import schema_with, whole_row, with_outputs

KINDS = ["assign", "access", "hex", "signed_token", "key"]
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_ANY_HEX = re.compile(r"[0-9A-Fa-f]{24,}")
# Header, payload and signature of a signed token; the first two are JSON objects in base64.
_TOKEN = re.compile(r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+")
# A line break, also one written with backslashes as in JSON strings.
_BREAK = re.compile(r"\r?\n|(?:\\+r)?\\+n")
# One or more lines of base64, the last of which may be shorter.
_BLOB = re.compile(rf"[A-Za-z0-9+/]{{40,}}(?:(?:{_BREAK.pattern})[A-Za-z0-9+/]{{40,}})*(?:(?:{_BREAK.pattern})[A-Za-z0-9+/]+)?={{0,2}}")
# How base64 of a DER sequence and of private SSH keys begins.
_DER_START = re.compile(r"M[A-P]")
_SSH_START = re.compile(r"b3BlbnNzaC1rZXkt")
# Texts without any of these cannot hold a secret of any kind.
_HINT = (
    r"""(?i:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=])|AKIA[A-Z0-9]{16}|eyJ[A-Za-z0-9_-]+\.eyJ"""
    r"""|[0-9a-f]{24}|[A-Za-z0-9+/]{40}"""
)


def _der_ends(data: bytes, at: int, end: int, depth: int = 0) -> bool:
    """Whether tag-length-value elements fill the range exactly, at every level."""
    while at < end:
        if end - at < 2 or depth > 12:
            return False
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            digits = size & 0x7F
            if not 0 < digits <= 4 or at + digits > end:
                return False
            size, at = int.from_bytes(data[at : at + digits], "big"), at + digits
        if at + size > end or (tag & 0x20 and not _der_ends(data, at, at + size, depth + 1)):
            return False
        at += size
    return True


def _der_parts(data: bytes) -> list[tuple[int, bytes]]:
    """Tags and contents of the elements in a well-formed DER sequence."""
    at = _der_size(data) - _content_size(data)
    parts = []
    while at < len(data):
        end = at + _der_size(data[at : at + 6])
        parts.append((data[at], data[end - _content_size(data[at : at + 6]) : end]))
        at = end
    return parts


def is_private_key(data: bytes) -> bool:
    """Whether bytes are a private key: an SSH key file, or a DER sequence that nests exactly as one.

    Public keys and certificates, which have other elements, are not.
    """
    if data.startswith(b"openssh-key-v1\0"):
        return True
    if len(data) <= 40 or data[0] != 0x30 or not data[1] or not _der_ends(data, 0, len(data)):
        return False
    tags, contents = zip(*_der_parts(data), strict=True)
    if tags[:2] == (0x30, 0x04):  # an algorithm and the encrypted key
        return len(tags) == 2 and contents[0][:1] == b"\x06"
    if tags[0] != 0x02 or contents[0] not in (b"\0", b"\1"):
        return False
    # After the version: all numbers of an RSA or DSA key, an elliptic-curve key, or an algorithm and its key.
    return (len(tags) >= 6 and set(tags[1:6]) == {0x02}) or tags[1:2] == (0x04,) or (tags[1:3] == (0x30, 0x04) and contents[1][:1] == b"\x06")


def is_token_header(header: str) -> bool:
    """Whether base64 text is the JSON header of a signed token."""
    try:
        fields = json.loads(base64.urlsafe_b64decode(header + "=" * (-len(header) % 4)))
    except ValueError:
        return False
    return isinstance(fields, dict) and isinstance(fields.get("alg"), str)


def _decoded(candidate: str) -> bytes:
    compact = "".join(candidate.split()).rstrip("=")
    try:
        return base64.b64decode(compact + "=" * (-len(compact) % 4))
    except binascii.Error:
        return b""


def _content_size(head: bytes) -> int:
    """Bytes inside the DER element that begins with ``head``, by its length field."""
    return int.from_bytes(head[2 : 2 + (head[1] & 0x7F)], "big") if head[1] & 0x80 else head[1]


def _der_size(head: bytes) -> int:
    """Bytes of the whole DER element that begins with ``head``."""
    return 2 + (head[1] & 0x7F if head[1] & 0x80 else 0) + _content_size(head)


def _blob_keys(text: str, start: int, end: int) -> list[tuple[int, int, str]]:
    """Spans of keys in neighbouring lines of base64; lines before and after a key may belong to something else."""
    if text[start] in "nr" and text[start - 1 : start] == "\\":
        start += 1  # the letter of a line break written with a backslash
    breaks = [m.span() for m in _BREAK.finditer(text, start, end)]
    starts, ends = [start, *(after for _, after in breaks)], [*(before for before, _ in breaks), end]
    lines = [text[a:b].rstrip("=") for a, b in zip(starts, ends, strict=True)]
    joined, places = "".join(lines), list(accumulate(map(len, lines), initial=0))
    spans, first = [], 0
    while first < len(lines):
        at, stops = places[first], []
        if first == 0 or _SSH_START.match(joined, at):
            stops = [len(lines), len(lines) - 1]
        if _DER_START.match(joined, at) and len(joined) - at >= 8:
            stop = at + -(-4 * _der_size(_decoded(joined[at : at + 8])) // 3)
            stops += [i for i in [bisect_left(places, stop)] if i < len(places) and places[i] == stop]
        last = next((i for i in stops if i > first and is_private_key(_decoded(joined[at : places[i]]))), None)
        if last:
            spans.append((starts[first], ends[last - 1], "key"))
        first = last or first + 1
    return spans


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) in code points: pattern matches, and encoded keys and tokens that decode."""
    spans = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    runs = [(m.start(), m.end()) for m in _HEX.finditer(text)]
    spans += [(start, end, "hex") for start, end in runs]
    runs += [(m.start(), m.end()) for m in _ANY_HEX.finditer(text)]
    spans += [(start, end, "key") for start, end in runs if (end - start) % 2 == 0 and is_private_key(bytes.fromhex(text[start:end]))]
    spans += [(m.start(), m.end(), "signed_token") for m in _TOKEN.finditer(text) if is_token_header(m[0].split(".")[0])]
    spans += [span for m in _BLOB.finditer(text) for span in _blob_keys(text, m.start(), m.end())]
    return sorted(set(spans), key=lambda span: (span[0], KINDS.index(span[2]), span[1]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    for batch in batches:
        texts = batch.column("_text")
        hinted = pc.fill_null(pc.match_substring_regex(texts, _HINT), False).to_pylist()
        found = [
            [{"kind": kind, "start": start, "end": end} for start, end, kind in find_secrets(texts[i].as_py())] if hint else []
            for i, hint in enumerate(hinted)
        ]
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found, pa.list_(span))], names=["row", "secrets"])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets``, the spans of likely credentials in every whole text.

    Assignments to secret-like names, access key ids and long hex runs are
    reported by pattern. Base64 and hex candidates are decoded besides: a
    private key is reported if its nested lengths and elements fit exactly, a
    signed token if its header parses. Public keys and certificates are not secrets. Keys may be hex in either case, or base64 wrapped over lines, also
    inside a JSON string. Texts are scanned in place, without a shuffle. A null or empty text
    has no spans. An input column named ``secrets`` is replaced.
    """
    packed = docs.select(whole_row(docs).alias("row"), F.col("text").alias("_text"))
    schema = schema_with(packed, "row", "secrets array<struct<kind:string,start:long,end:long>>")
    return with_outputs(packed.mapInArrow(_scan, schema), "row", docs.columns, ["secrets"])
