"""URL filtering: host and path rules first, boosted trees over lexical features for the rest."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sidecar_lake.llm.frames import whole_row, with_outputs
from sidecar_lake.session import checkpoint_root, stage

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = [
    "length", "host_length", "depth", "labels", "digits", "hyphens", "entropy", "parameters", "suffix_share", "suffix_blocked",
]
# Weight of the overall block rate in a suffix's own rate, in URLs.
_PRIOR = 20
# Parts of the labelled URLs; a URL's suffix is rated by the labels of the other parts.
_FOLDS = 5


def host_of(url: Column) -> Column:
    """Text between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, null if none fits.

    A rule such as ``("block", "example.com/en/")`` fits its host, all
    subdomains, and paths that start with its path.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, pattern in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        domain, slash, rest = pattern.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, pattern).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def _entropy(text: Column) -> Column:
    """Bits per character."""
    characters = F.split(text, "")
    share = lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / F.length(text)
    bits = F.transform(F.array_distinct(characters), lambda c: F.when(c != "", -share(c) * F.log2(share(c))).otherwise(0.0))
    return F.when(F.length(text) > 0, F.aggregate(bits, F.lit(0.0), lambda total, x: total + x)).otherwise(0.0)


def _lexical(rows: DataFrame) -> DataFrame:
    """Features of the URL's text, and its suffix: the last two labels of the host."""
    url, host, path = F.coalesce(F.col("url"), F.lit("")), F.col("host"), F.col("path")
    length = F.greatest(F.length(url), F.lit(1))
    return rows.withColumns(
        {
            "length": F.length(url),
            "host_length": F.length(host),
            "depth": F.regexp_count(path, F.lit("/[^/]")),
            "labels": F.regexp_count(host, F.lit(r"[^.]+")),
            "digits": F.regexp_count(url, F.lit("[0-9]")) / length,
            "hyphens": F.regexp_count(host, F.lit("-")),
            "entropy": _entropy(host),
            "parameters": F.regexp_count(F.regexp_extract(url, r"\?([^#]*)", 1), F.lit("[^&]+")),
            "suffix": F.substring_index(host, ".", -2),
        }
    )


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], max_training_urls: int = 20_000, trees: int = 10) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to every page.

    URLs that a rule fits follow the longest one. They also serve as labelled
    examples for boosted trees, which judge all others by length, depth, digit
    share, entropy, parameters and how common and how often blocked their
    suffix is. Suffixes are counted over all pages, but no labelled URL is told
    its own label that way; the trees are fitted on about
    ``max_training_urls`` labelled URLs, chosen by hash.

    A null URL, or one without ``://``, has an empty host and path, fits no
    rule and is judged by the trees. If the examples hold one verdict only,
    that is the answer for the rest, and without examples it is allow. Repeated
    rows get equal verdicts. An empty table gives an empty result. Input
    columns named like an output are replaced.
    """
    parsed = pages.select(whole_row(pages).alias("row"), F.col("url")).withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    known = parsed.withColumns({"rule": rule, "given": verdict, "url_hash": F.xxhash64("url")})
    rows = stage(_lexical(known).drop("url"), "url-features")
    blocked = (F.col("given") == "block").cast("int")
    fold = F.pmod("url_hash", F.lit(_FOLDS)).cast("int")
    in_folds = lambda label: F.array(*[F.count(F.when(fold == i, label)) for i in range(_FOLDS)])
    counts = rows.groupBy("suffix").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("given").alias("labelled"),
        F.count_if(blocked == 1).alias("blocked"),
        in_folds(F.col("given")).alias("fold_labelled"),
        in_folds(F.when(blocked == 1, 1)).alias("fold_blocked"),
    )
    counts = stage(counts, "url-suffixes")
    total = counts.agg(F.sum("n").alias("n"), F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")).first()
    labelled, bad = total["labelled"] or 0, total["blocked"] or 0
    outputs = ["host", "path", "rule", "verdict"]
    if bad in (0, labelled):
        answer = F.coalesce("given", F.lit("block" if labelled else "allow"))
        answer = F.coalesce("given", F.lit("allow")) if bad == 0 else answer
        return with_outputs(rows.withColumn("verdict", answer), "row", pages.columns, outputs)

    others = lambda name: F.col(name) - F.when(F.col("given").isNotNull(), F.get(f"fold_{name}", fold)).otherwise(0)
    rate = (others("blocked") + _PRIOR * bad / labelled) / (others("labelled") + _PRIOR)
    full = rows.join(counts, "suffix").withColumns({"suffix_share": F.col("n") / total["n"], "suffix_blocked": rate})
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(full)
    share = min(1.0, max_training_urls / labelled)
    sample = assembled.where(F.col("given").isNotNull() & (F.pmod("url_hash", F.lit(1_000_000)) < int(share * 1_000_000)))
    checkpoint_root(pages.sparkSession)
    trained = GBTClassifier(featuresCol="features", labelCol="label", maxIter=trees, maxDepth=4, seed=20).fit(
        sample.select("features", blocked.alias("label"))
    )
    judged = trained.transform(assembled).withColumn(
        "verdict", F.coalesce("given", F.when(F.col("prediction") == 1, "block").otherwise("allow"))
    )
    return with_outputs(judged, "row", pages.columns, outputs)
