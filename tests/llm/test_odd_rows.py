"""Every corpus operator on a few rows with nulls, empty and repeated texts, clashing columns, and on no rows."""

from __future__ import annotations

import base64
import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sidecar_lake.llm.exact_dedup import exact_duplicates
from sidecar_lake.llm.near_dedup import drop_near_duplicates
from sidecar_lake.llm.packing import pack_documents
from sidecar_lake.llm.secret_scan import find_secrets, is_private_key
from sidecar_lake.llm.shards import draw_matrix
from sidecar_lake.llm.toxicity import score_toxicity, train_toxicity

SCHEMA = "doc_id long, text string, source string, row string, score string, size string, shard string, kept string, url string"
LONG = "one two three four five six seven eight nine ten " * 5000
TEXTS = [(1, "a b\nc"), (1, "a b\nc"), (2, "a  b c"), (None, "a b c"), (3, None), (4, ""), (None, None), (5, LONG), (6, LONG + "end")]


def _toxicity(docs):
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    return score_toxicity(docs, train_toxicity(docs, labels, F.lit(True)))


def _pack(docs):
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "s" if n % 2 else None, "x", "x", "x", "x", "x", f"http://b.example/{n % 3 and 'x/'}") for n, (i, text) in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


def test_one_document_of_each_group_stays(docs):
    kept = exact_duplicates(docs).where("kept").select("doc_id", "group_size").collect()
    assert sorted(map(tuple, kept)) == [(1, 4), (3, 3), (5, 1), (6, 1)]
    assert exact_duplicates(docs, bucket_rows=1).where("kept").count() == 4  # copies spread over overflow pages
    near = [r.doc_id for r in drop_near_duplicates(docs).collect()]
    assert sorted(near, key=str) == [1, 3, 4, 5, None]


def _der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


# Made-up numbers in the shape of real keys.
_NUMBER, _LONG = _der(2, bytes(range(1, 18))), _der(2, bytes(range(1, 20)))
_ALGORITHM = _der(0x30, _der(6, b"\x2a\x86\x48\xce\x3d\x02\x01"), _der(5))
_RSA = _der(0x30, _der(2, b"\0"), *4 * [_LONG], _NUMBER)


def test_only_private_keys_are_keys():
    scalar, point = _der(4, bytes(range(1, 49))), _der(3, b"\0\4" + bytes(range(64)))
    private = [
        _RSA,
        _der(0x30, _der(2, b"\1"), scalar, _der(0xA1, point)),
        _der(0x30, _der(2, b"\0"), _ALGORITHM, _der(4, _RSA)),
        _der(0x30, _ALGORITHM, scalar),
        b"openssh-key-v1\0" + bytes(80),
    ]
    public = [
        _der(0x30, _der(2, bytes(range(1, 100))), _der(2, b"\1\0\1")),
        _der(0x30, _ALGORITHM, point),
        _der(0x30, _der(0x30, _der(0xA0, _der(2, b"\2")), _NUMBER, _ALGORITHM), _ALGORITHM, point),
        b"".join(len(part).to_bytes(4, "big") + part for part in (b"ssh-rsa", b"\1\0\1", bytes(range(1, 100)))),
        _RSA[:-1],
        _RSA + b"\0",
    ]
    assert all(map(is_private_key, private)) and not any(map(is_private_key, public))
    lines = ["ssh-rsa " + base64.b64encode(public[3]).decode(), base64.b64encode(public[0]).decode(), base64.b64encode(public[2]).decode()]
    assert not [span for line in lines for span in find_secrets(line) if span[2] == "key"]


def test_very_long_runs_of_white_space_are_packed(spark):
    pieces = _pack(spark.createDataFrame([(1, " " * 1_000_000), (2, "a b")], "doc_id long, text string")).collect()
    ids = [i for r in sorted(pieces, key=lambda r: (r.doc_id, r.start)) for i in r.ids]
    assert ids == [220] * 1_000_000 + [0, 64, 275, 0]


def test_keys_are_found_in_every_form():
    # In base64 two full lines and a short one.
    data = _RSA
    encoded = base64.b64encode(data).decode()
    wrapped = "\n".join(encoded[i : i + 64] for i in range(0, len(encoded), 64))
    marked = f"-----BEGIN PRIVATE KEY-----\n{wrapped}\n-----END PRIVATE KEY-----\n"
    quoted, windows = json.dumps(wrapped)[1:-1], json.dumps(wrapped.replace("\n", "\r\n"))[1:-1]
    forms = [
        (marked, wrapped),
        (json.dumps({"private": marked}), quoted),
        (json.dumps({"private": marked.replace("\n", "\r\n")}), windows),
        (f"see\n{wrapped}\n\nthe end", wrapped),
        (f"see\n{wrapped}\nthanks", wrapped),
        (f"see\n{encoded}\nthanks", encoded),
        (f"{'ab' * 32}\n{wrapped}\n", wrapped),
        (f"der: {data.hex().upper()}.", data.hex().upper()),
        (f"der: {data.hex()}.", data.hex()),
    ]
    for text, key in forms:
        assert [text[start:end] for start, end, kind in find_secrets(text) if kind == "key"] == [key]


def test_huge_tables_are_dealt_without_replacement():
    half = 10**9
    drawn = [draw_matrix([half, half], 2, seed) for seed in range(300)]
    assert all(a + c == b + d == a + b == c + d == half for (a, b), (c, d) in drawn)
    # Drawing with replacement would double the variance.
    assert np.var([first[0] for first, _ in drawn]) == pytest.approx(half / 8, rel=0.3)
