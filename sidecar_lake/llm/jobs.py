"""Corpus jobs over a tables folder holding ``documents``, ``labels``, ``pages``, ``benchmark``
and ``embeddings`` as Parquet.

Each job takes a session and the folder, applies one operator to the whole
table and returns what it decided per document, page, piece, item or vector.
"""

from __future__ import annotations

import os
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sidecar_lake.llm.clusters import cluster_vectors
from sidecar_lake.llm.exact_dedup import exact_duplicates
from sidecar_lake.llm.frames import read_table
from sidecar_lake.llm.mixing import plan_mix
from sidecar_lake.llm.near_dedup import near_duplicates
from sidecar_lake.llm.packing import pack_documents
from sidecar_lake.llm.passage_dedup import remove_repeated_passages
from sidecar_lake.llm.pieces import decode_pieces, encode_pieces
from sidecar_lake.llm.quality import judge_quality
from sidecar_lake.llm.ranked_search import rank_documents
from sidecar_lake.llm.secret_scan import scan_secrets
from sidecar_lake.llm.shards import shuffle_into_shards
from sidecar_lake.llm.toxicity import score_toxicity, train_toxicity
from sidecar_lake.llm.url_filter import judge_urls

SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def held_out() -> Column:
    """Whether a document is in the quarter, chosen by id, that never trains the toxicity model."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def _utf8(text: str) -> Column:
    return F.coalesce(F.col(text), F.lit("")).cast("binary")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in uniformly shuffled shards whose row counts are at most one apart."""
    placed = shuffle_into_shards(read_table(spark, tables_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id",
        (F.octet_length(_utf8("text")) + 1).cast("long").alias("size"),
        F.crc32(_utf8("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, from a model that never saw the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_toxicity(docs, read_table(spark, tables_dir, "labels"), ~held_out())
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted"
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group and survivor of every document, by distinct two-word shingles."""
    grouped = near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=2, percent=80)
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def packed_pieces(spark: SparkSession, tables_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Place of every document's tokens in sequences of 1024, with a checksum of the ids."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    packed = pack_documents(read_table(spark, tables_dir, "documents"), ranks_file, keep_ids=False)
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes, beside its source's size and target."""
    planned = plan_mix(read_table(spark, tables_dir, "documents").select("doc_id", "source", "text"), SOURCE_WEIGHTS)
    return planned.select("doc_id", "size", "source_size", "target", "taken")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and spans of likely credentials in every document."""
    found = scan_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    basic = ("assign", "access", "hex")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = listed(F.filter("secrets", lambda s: s["kind"].isin(*basic)))
    return found.select(
        "doc_id", *[count(kind) for kind in basic], F.sha2(base.cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group and survivor of every document among texts equal up to white space."""
    marked = exact_duplicates(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that it or an earlier document already had."""
    cleaned = remove_repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "text", "removed")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts, probability of good quality and verdict for every document."""
    return judge_quality(read_table(spark, tables_dir, "documents"))


def _ids_sha256(lists: pa.Array) -> pa.Array:
    """Digest of each list of ids, written as little-endian 32-bit integers."""
    values, offsets = lists.values.to_numpy().astype("<u4"), lists.offsets.to_numpy()
    return pa.array([sha256(values[a:b].tobytes()).hexdigest() for a, b in zip(offsets, offsets[1:], strict=False)], pa.string())


def document_pieces(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document's SentencePiece ids and the text they decode to, as digests."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(read_table(spark, tables_dir, "documents").select("doc_id", "text"), model_file)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.arrow_udf(_ids_sha256, "string")("ids").alias("ids_sha256"),
        F.sha2(decode_pieces(encoded, model_file).cast("binary"), 256).alias("decoded_sha256"),
    )


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that share the most telling terms with each benchmark item."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster, distance and inertia of every complete embedding."""
    clustered = cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    centroid = F.array_join(F.transform("centroid", lambda x: x.cast("string")), ",")
    return clustered.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(centroid.cast("binary"), 256).alias("centroid_sha256")
    )
