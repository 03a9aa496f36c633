"""Ranked search, clustering and SentencePiece encoding against plain Python."""

from __future__ import annotations

import os
import re
from collections import Counter
from hashlib import sha256
from math import floor, isfinite, log

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from sidecar_lake.llm import clusters, jobs, ranked_search
from sidecar_lake.llm.clusters import cluster_vectors
from sidecar_lake.llm.frames import read_table
from sidecar_lake.llm.pieces import AlignedNormalizer, decode_pieces, encode_pieces
from sidecar_lake.llm.ranked_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _order(rows):
    return sorted(map(tuple, rows), key=repr)


def _terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def ranking(docs, items, top: int = 20) -> list[tuple]:
    """Every document scored against every item."""
    counts = [(doc_id, Counter(_terms(text))) for doc_id, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    weight = {t: floor(1000 * log((2 * n_docs + 2) / (2 * n + 1))) for t, n in holding.items()}
    rows = []
    for item_id, text in items:
        wanted, scored = Counter(_terms(text)), []
        for doc_id, own in counts:
            m = 75 + (25 * own.total() * n_docs) // max(n_terms, 1)
            score = sum(n * weight[t] * ((1_000_000_000 * own[t]) // (1000 * own[t] + 12 * m)) for t, n in wanted.items() if own[t])
            if score:
                scored.append((-score, doc_id is None, doc_id or 0))
        rows += [(item_id, i, None if none else doc_id, -s) for i, (s, none, doc_id) in enumerate(sorted(scored)[:top], 1)]
    return rows


@pytest.mark.parametrize("bucket_docs", [1024, 16])
def test_ranked_documents(spark, tables_dir, monkeypatch, bucket_docs):
    monkeypatch.setattr(ranked_search, "BUCKET_DOCS", bucket_docs)
    monkeypatch.setattr(ranked_search, "FIRST_BUCKETS", 4)
    rows = jobs.benchmark_matches(spark, tables_dir).collect()
    docs, items = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    assert _order(rows) == _order(ranking(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect()))


def test_ranked_search_of_odd_rows(spark, monkeypatch):
    docs = [(3, "Red fox"), (1, "red FOX"), (None, "red fox"), (3, "Red fox"), (4, None), (5, ""), (6, "fox " * 100_000), (7, "Ähre ähre"), (8, "--")]
    items = [(1, "the red red fox"), (2, None), (3, "!"), (None, "Ähre"), (4, "fox"), (4, "red")]
    table = spark.createDataFrame([(*row, "x") for row in docs], "doc_id long, text string, score string")
    asked = spark.createDataFrame([(*row, "x") for row in items], "item_id long, text string, rank string")
    assert _order(rank_documents(table, asked, 3).collect()) == _order(ranking(docs, items, 3))
    monkeypatch.setattr(ranked_search, "ITEM_BYTES", 8)  # several passes
    assert _order(rank_documents(table, asked, 3).collect()) == _order(ranking(docs, items, 3))
    assert rank_documents(table.limit(0), asked).collect() == rank_documents(table, asked.limit(0)).collect() == []


def clustering(vectors, k: int = 40) -> list[tuple]:
    """The same clustering with every distance computed in full."""
    kept = [(i, [floor(256 * x) for x in v]) for i, v in vectors if v and len(v) == 64 and all(x is not None and isfinite(x) for x in v)]
    first = sorted((i is None, sha256(f"2:{i}".encode()).hexdigest(), v) for i, v in kept)[:k]
    data, centroids = np.array([v for _, v in kept]), np.array([v for *_, v in first])

    def distances():
        return np.stack([((data - c) ** 2).sum(axis=1) for c in centroids], axis=1)

    for _ in range(5):
        nearest = distances().argmin(axis=1)
        for c in set(nearest):
            centroids[c] = data[nearest == c].sum(axis=0) // (nearest == c).sum()
    nearest, distance = distances().argmin(axis=1), distances().min(axis=1)
    inertia = [int(distance[nearest == c].sum()) for c in range(len(centroids))]
    names = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return [(i, int(c), int(d), inertia[c], sum(inertia), names[c]) for (i, _), c, d in zip(kept, nearest, distance, strict=True)]


def test_clusters(spark, tables_dir, monkeypatch):
    monkeypatch.setattr(clusters, "CHUNK_ROWS", 200)
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding").collect()
    assert _order(jobs.embedding_clusters(spark, tables_dir).collect()) == _order(clustering(vectors))


def test_clusters_of_odd_vectors(spark):
    copies = [(i, [float(i % 3)] * 64) for i in range(200)]
    odd = [(1, [0.5] * 64), (None, [-0.3] * 64), (None, None), (5, []), (6, [1.0] * 63), (7, [float("nan")] * 64), (8, [float("inf")] * 64), (9, [None] * 64)]
    table = spark.createDataFrame([(*row, "x") for row in copies + odd], "vec_id long, embedding array<double>, cluster string")
    got = cluster_vectors(table, clusters=4)
    assert [len(r.centroid) for r in got.collect()] == [64] * 202
    assert _order(r[:5] for r in got.collect()) == _order(r[:5] for r in clustering(copies + odd, 4))
    assert cluster_vectors(table.limit(0)).collect() == [] and cluster_vectors(table.where("vec_id = 9 AND cluster = 'y'")).columns == got.columns


def test_encoding_equals_the_library(spark, tables_dir, model_file):
    library = SentencePieceProcessor(model_file=model_file)
    expected = []
    for doc_id, text in read_table(spark, tables_dir, "documents").select("doc_id", "text").collect():
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        digest = sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest()
        expected.append((doc_id, len(ids), digest, sha256(library.decode(ids).encode()).hexdigest()))
    assert _order(jobs.document_pieces(spark, tables_dir).collect()) == _order(expected)


def test_pieces_keep_their_place_in_the_text(spark, model_file):
    texts = ["", None, " ", "a  b", "a\0b", "▁x ▁", "naïve 😀 \n\t", "<s> </s> <0x0A>", "x" * 100_000, " " * 100_000, "a", "a"]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = encode_pieces(docs, model_file)
    library = SentencePieceProcessor(model_file=model_file)
    for row in encoded.select("*", decode_pieces(encoded, model_file).alias("back")).collect():
        data = (row.text or "").encode()
        assert row.ids == library.encode(row.text or "", add_bos=True, add_eos=True)
        assert row.back == library.decode(row.ids)
        assert row.starts[0] == row.ends[0] == 0 and row.starts[1:] == row.ends[:-1] and row.ends[-1] == len(data)
        for i, start, end in zip(row.ids, row.starts, row.ends, strict=True):
            if start and not library.is_byte(i) and not library.is_control(i):
                assert data[start:end].decode().replace(" ", "▁") == library.id_to_piece(i)
    assert encode_pieces(docs.limit(0), model_file).collect() == []


@pytest.mark.parametrize("flags", [{}, {"remove_extra_whitespaces": False}, {"add_dummy_prefix": False}, {"escape_whitespaces": False}])
def test_character_maps_are_applied_longest_first(flags):
    library = SentencePieceNormalizer(rule_name="nmt_nfkc", **flags)
    own = AlignedNormalizer(ModelProto.FromString(library.serialized_model_proto()).normalizer_spec)
    for text in ["  ａﬁ  x ", "\x01", "\x01 a", " \x01 ", "é ｶﾞ が  　", "", " ", "①②½ Å ¨ a b", "plain words"]:
        data, source = own(text)
        assert data.decode() == library.normalize(text)
        assert len(source) == len(data) + 1 and (np.diff(source) >= 0).all() and source[-1] == len(text.encode())
    data, source = own("xﬁ が")
    assert bytes(np.frombuffer(data, np.uint8)[source[:-1] == 1]) == b"fi"  # both letters come from the one ligature
