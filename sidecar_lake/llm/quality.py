"""Quality filtering by rules that vote, weighted by their estimated accuracy."""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sidecar_lake.llm.frames import SPACES
from sidecar_lake.session import stage

WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def text_counts(docs: DataFrame, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Word, symbol and repetition counts of every whole text, beside the ``carry`` columns.

    ``n_repeat_words`` counts words that lie in an 8-word window found at least
    twice in the text. Windows are hashed in place; only a text in which some
    hash repeats sorts its windows to find where the repeats lie.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(*carry, text.alias("_text")).withColumn(
        "_words", F.array_remove(F.split("_text", SPACES), "")
    )
    n = F.size("_words")
    windows = F.when(
        n >= WINDOW,
        F.transform(F.sequence(F.lit(1), n - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("_words", i, WINDOW))),
    ).otherwise(F.array().cast("array<bigint>"))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = split.select(
        *carry,
        n.cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("_text", F.lit(r"\p{L}")).cast("long").alias("n_letters"),
        F.size(F.array_distinct("_words")).alias("n_distinct"),
        lines.alias("_lines"),
        windows.alias("_windows"),
    )
    marked = counted.withColumn(
        "_sorted",
        F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    repeats = lambda e, i: F.coalesce(F.get("_sorted", i)["h"] == e["h"], F.lit(False))
    starts = marked.withColumn(
        "_starts",
        F.sort_array(
            F.transform(F.filter("_sorted", lambda e, i: repeats(e, i - 1) | repeats(e, i + 1)), lambda e: e["i"])
        ),
    )
    # Each repeated window adds the words up to the start of the next one, all eight at most.
    covered = F.aggregate(
        F.transform("_starts", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get("_starts", i + 1) - at, F.lit(WINDOW)))),
        F.lit(0),
        lambda total, words: total + words,
    )
    return starts.select(
        *carry,
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("_lines").alias("n_lines"),
        "n_letters",
        "n_distinct",
    )


def _vote(bad: Column, good: Column) -> Column:
    """-1 for bad, 1 for good, 0 to abstain."""
    return F.when(bad, F.lit(-1)).when(good, F.lit(1)).otherwise(F.lit(0))


def rule_votes() -> dict[str, Column]:
    """The rules over the counts; each abstains between its two thresholds."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    mean = F.col("word_chars") / words
    symbols = F.col("n_symbols") / words
    lines = F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))
    repeats = F.col("n_repeat_words") / words
    letters = F.col("n_letters") / F.greatest(F.col("word_chars"), F.lit(1))
    distinct = F.col("n_distinct") / words
    return {
        "length": _vote(F.col("n_words") < 20, F.col("n_words") >= 50),
        "word_length": _vote((mean < 2) | (mean > 15), mean.between(3, 10)),
        "symbols": _vote(symbols > 0.1, symbols < 0.03),
        "lines": _vote(lines > 0.3, lines < 0.1),
        "repeats": _vote(repeats > 0.2, repeats < 0.05),
        "letters": _vote(letters < 0.6, letters > 0.85),
        # Long texts reuse words, so only short ones can be praised for variety.
        "variety": _vote((distinct < 0.1) & (F.col("n_words") < 2000), distinct > 0.3),
    }


def estimate_accuracies(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 100) -> tuple[float, list[dict[int, float]]]:
    """Expectation-maximisation over vote patterns and their counts.

    Returns the log odds of good documents and, per rule, the log-odds weight
    of each vote. Every rule starts as right four times out of five, and this
    start stays as a prior worth a hundredth of the documents, so the two
    classes cannot trade places. With no documents the start is returned.
    """
    start = {True: {1: 0.6, 0: 0.25, -1: 0.15}, False: {1: 0.15, 0: 0.25, -1: 0.6}}
    rules = len(patterns[0][0]) if patterns else 0
    total = sum(n for _, n in patterns)
    weight = 1 + total / 100
    good = 0.8
    chance = {y: [dict(start[y]) for _ in range(rules)] for y in start}
    for _ in range(rounds):
        seen = {y: [{v: p * weight for v, p in start[y].items()} for _ in range(rules)] for y in start}
        mass = {True: 0.8 * weight, False: 0.2 * weight}
        for votes, n in patterns:
            odds = log(good / (1 - good)) + sum(log(chance[True][j][v] / chance[False][j][v]) for j, v in enumerate(votes))
            is_good = 1 / (1 + exp(-max(-500.0, min(500.0, odds))))
            for y, share in ((True, is_good), (False, 1 - is_good)):
                mass[y] += n * share
                for j, v in enumerate(votes):
                    seen[y][j][v] += n * share
        good = mass[True] / (mass[True] + mass[False])
        chance = {y: [{v: c / sum(one.values()) for v, c in one.items()} for one in seen[y]] for y in seen}
    weights = [{v: log(chance[True][j][v] / chance[False][j][v]) for v in (-1, 0, 1)} for j in range(rules)]
    return log(good / (1 - good)), weights


def judge_quality(docs: DataFrame, carry: tuple[str, ...] = ("doc_id",), keep_above: float = 0.5) -> DataFrame:
    """Counts, the probability of good quality, and the verdict for every document.

    Adds ``base_failed`` (under 20 words, or over 30 % of words in repeated
    windows), ``quality`` (posterior probability) and ``kept``: the hard limits
    pass and the weighted votes reach ``keep_above``. Accuracies are estimated
    without labels over all documents; only the counts of vote patterns, three
    to the power of the number of rules at most, reach the driver.

    A null or empty text has zero words and is not kept. Equal texts get equal
    verdicts. An empty table gives an empty result.
    """
    votes = rule_votes()
    stored = stage(text_counts(docs, carry).withColumn("_votes", F.array(*votes.values())), "quality-counts")
    patterns = [(tuple(r["_votes"]), r["n"]) for r in stored.groupBy("_votes").agg(F.count(F.lit(1)).alias("n")).collect()]
    prior, weights = estimate_accuracies(sorted(patterns))
    odds = F.lit(prior)
    for j, weight in enumerate(weights):
        vote = F.get("_votes", F.lit(j))
        odds = odds + F.when(vote == 1, weight[1]).when(vote == -1, weight[-1]).otherwise(weight[0])
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return stored.withColumns({"base_failed": failed, "quality": 1 / (1 + F.exp(-odds))}).select(
        *carry, *COUNTS, "base_failed", "quality", (~F.col("base_failed") & (F.col("quality") >= keep_above)).alias("kept")
    )
