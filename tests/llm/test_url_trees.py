"""The trees' verdicts on URLs that no rule fits. All URLs are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sidecar_lake.llm.url_filter import judge_urls


def test_trees_judge_urls_without_a_rule_by_how_they_look(spark):
    """Every host has a suffix of its own, so a suffix's rate must not stand in for a URL's own label."""
    draw = random.Random(4)
    letters = lambda n: "".join(draw.choice("abcdefghij") for _ in range(n))
    rows = []
    for i in range(4000):
        junk = i % 2 == 0
        # One labelled URL in ten looks like the other kind. The endings differ in nothing that is measured.
        end = "bca" if i % 4 >= 2 else "abc" if junk != (i % 40 < 2) else "acb"
        if junk:
            url = f"http://{letters(3)}-{draw.randrange(10**6)}-{letters(4)}.{letters(7)}.{end}/{draw.randrange(10**8)}?a={i}&b={letters(3)}&c=1"
        else:
            url = f"http://www.{letters(7)}.{end}/{letters(6)}/{letters(8)}/{letters(5)}"
        rows.append((i, url, junk))
    pages = spark.createDataFrame(rows, "page_id long, url string, junk boolean")
    unknown = judge_urls(pages, [("block", "abc/"), ("allow", "acb/")]).where(F.col("rule").isNull())
    assert unknown.count() == 2000
    assert unknown.where((F.col("verdict") == "block") == F.col("junk")).count() >= 1900
