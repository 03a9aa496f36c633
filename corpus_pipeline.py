"""From raw documents to packed training sequences, in stages that each read the last one's output.

Every stage turns an empty table into an empty one and leaves columns it does not know as they are.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sidecar_lake.llm.exact_dedup import exact_duplicates
from sidecar_lake.llm.frames import read_table
from sidecar_lake.llm.jobs import SOURCE_WEIGHTS, held_out
from sidecar_lake.llm.mixing import mix_documents
from sidecar_lake.llm.near_dedup import drop_near_duplicates
from sidecar_lake.llm.packing import pack_documents
from sidecar_lake.llm.toxicity import score_toxicity, train_toxicity
from sidecar_lake.session import configure, stage


def _kept(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: str) -> DataFrame:
    """The rows that a judgement of ``doc_id`` and ``text`` keeps, with all their columns as they were."""
    names = [name if name in ("doc_id", "text") else f"_own_{i}" for i, name in enumerate(docs.columns)]
    return judge(docs.toDF(*names)).where(condition).select(*names).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, does not reject.

    Null and empty texts are judged by the model's bias. Without labelled
    documents nothing tells toxic texts apart, and all stay.
    """
    model = train_toxicity(docs, read_table(spark, tables_dir, "labels"), ~held_out())
    return _kept(docs, lambda rows: score_toxicity(rows, model), "predicted = 0" if len(model[1]) else "true")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One of the documents whose texts are equal up to white space: the one with the smallest id, nulls last.

    Null and empty texts are equal. Of repeated rows one stays.
    """
    return _kept(docs, exact_duplicates, "kept")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group that shares four fifths of its five-word shingles: the one with the smallest id.

    Documents without words all stay.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of all sources, left out or repeated to reach the target weights.

    Documents without a source are a source of their own; texts without words go along with their neighbours.
    """
    return mix_documents(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents with their places in sequences of 1024; a null or empty text is its separator only."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's rows are stored before the next one starts."""
    configure(spark)
    docs = read_table(spark, tables_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, tables_dir), f"corpus-{name}")
    return docs
