"""Toxicity scoring: logistic regression over hashed word n-grams, trained with FTRL-proximal."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sidecar_lake.llm.frames import schema_with, whole_row, with_outputs
from sidecar_lake.llm.words import PLAIN_WORDS, WordHasher, mix

# Features are hashed into 2^24 weights, of which the L1 penalty leaves few.
BITS = 24


def hashed_features(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and places of all words, word pairs and pairs that skip one word (not made unique).

    Text ``i`` has the words from ``bounds[i]`` to ``bounds[i + 1]``; no pair crosses into the next text.
    """
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    near, far = text[:-1] == text[1:], text[:-2] == text[2:]
    pairs = mix(words[:-1][near] * np.uint64(3) + words[1:][near])
    skips = mix(words[:-2][far] * np.uint64(5) + words[2:][far] + np.uint64(1))
    places = np.concatenate([words, pairs, skips]) >> np.uint64(64 - BITS)
    return np.concatenate([text, text[:-1][near], text[:-2][far]]), places.astype(np.int64)


def train_ftrl(
    examples: list[tuple[np.ndarray, int]],
    epochs: int = 4,
    alpha: float = 1.0,
    beta: float = 1.0,
    l1: float = 4.0,
    l2: float = 1.0,
    seed: int = 20,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Bias, places and values of the non-zero weights.

    Each weight has its own learning rate, falling with the squared gradients
    it has seen; weights whose evidence stays below ``l1`` are exactly zero.
    """
    z, n = np.zeros(1 << BITS, dtype=np.float32), np.zeros(1 << BITS, dtype=np.float32)
    bias, bias_n = 0.0, 1.0
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for k in rng.permutation(len(examples)):
            places, label = examples[k]
            zi, ni = z[places], n[places]
            w = np.where(np.abs(zi) <= l1, 0, -(zi - np.sign(zi) * l1) / ((beta + np.sqrt(ni)) / alpha + l2))
            gradient = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -35, 35))) - label
            grown = ni + gradient * gradient
            z[places] = zi + gradient - (np.sqrt(grown) - np.sqrt(ni)) / alpha * w
            n[places] = grown
            bias_n += gradient * gradient
            bias -= alpha * gradient / np.sqrt(bias_n)
    places = np.flatnonzero(np.abs(z) > l1)
    zi = z[places]
    values = -(zi - np.sign(zi) * l1) / ((beta + np.sqrt(n[places])) / alpha + l2)
    return float(bias), places.astype(np.int32), values.astype(np.float32)


def _train_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher, examples = WordHasher(PLAIN_WORDS), []
    for batch in batches:
        labels = batch.column("label").to_pylist()
        for first, bounds, words in hasher.hash_batch(batch.column("text")):
            text, places = hashed_features(words, bounds)
            unique = np.unique((text << BITS) | places)
            ends = np.searchsorted(unique, np.arange(len(bounds)) << BITS)
            for i in range(len(bounds) - 1):
                own = unique[ends[i] : ends[i + 1]] & ((1 << BITS) - 1)
                examples.append((own.astype(np.int32), labels[first + i]))
    bias, places, values = train_ftrl(examples)
    yield pa.RecordBatch.from_pydict({"bias": [bias], "places": [places], "weights": [values]})


def train_toxicity(docs: DataFrame, labels: DataFrame, train_on: Column, max_documents: int = 12_000) -> tuple[float, np.ndarray, np.ndarray]:
    """Fit the model on labelled documents for which ``train_on`` (over ``doc_id``) holds.

    About ``max_documents`` labelled documents, chosen by the hash of their id,
    are the training sample; one task passes over it, in an order that the texts decide. Conflicting labels count
    as toxic, null labels are ignored. Without labelled documents every
    score is one half.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & train_on)
    one_each = usable.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
    share = min(1.0, max_documents / max(1, one_each.count()))
    drawn = one_each.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # The sample is bounded, so it goes to every task that scans documents.
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "label")
    # Training depends on the order of the examples, so it is the same in every run.
    ordered = sample.repartition(1).sortWithinPartitions(F.xxhash64("text"), "label")
    model = ordered.mapInArrow(_train_task, "bias double, places array<int>, weights array<float>").first()
    if model is None:
        return 0.0, np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.float32)
    return model["bias"], np.array(model["places"], dtype=np.int64), np.array(model["weights"], dtype=np.float32)


def score_toxicity(docs: DataFrame, model: tuple[float, np.ndarray, np.ndarray], threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1, higher is more likely toxic) and ``predicted`` (1 from ``threshold`` on).

    Every whole text is scored in place, without a shuffle. A null or empty
    text gets the score of the bias. An empty table gives an empty result.
    Input columns named ``score`` or ``predicted`` are replaced.
    """
    bias, places, weights = model
    shared = docs.sparkSession.sparkContext.broadcast((places, weights))

    def score_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, weights = shared.value
        table = np.zeros(1 << BITS, dtype=np.float32)
        table[places] = weights
        hasher = WordHasher(PLAIN_WORDS)
        for batch in batches:
            sums = np.full(batch.num_rows, bias)
            for first, bounds, words in hasher.hash_batch(batch.column("_text")):
                text, found = hashed_features(words, bounds)
                weighty = table[found] != 0
                unique = np.unique((text[weighty] << BITS) | found[weighty])
                np.add.at(sums, first + (unique >> BITS), table[unique & ((1 << BITS) - 1)])
            scores = 1 / (1 + np.exp(-np.clip(sums, -35, 35)))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(scores)], names=["row", "score"])

    packed = docs.select(whole_row(docs).alias("row"), F.col("text").alias("_text"))
    scored = packed.mapInArrow(score_task, schema_with(packed, "row", "score double"))
    predicted = scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
    return with_outputs(predicted, "row", docs.columns, ["score", "predicted"])
