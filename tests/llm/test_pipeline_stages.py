"""The stages of the corpus pipeline on rows with nulls, copies and columns named like what the stages compute."""

from __future__ import annotations

import corpus_pipeline
import pytest

SCHEMA = "doc_id long, text string, source string, score string, predicted string, kept string, keep_id string, group_size string"
GOOD = "calm rivers carry small boats past green hills while people read old books near warm fires"


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, i % 2) for i in range(400) if i % 2 == 0 or i % 5]
    spark.createDataFrame(rows, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def docs(spark):
    # Every second text holds a made-up word that marks it as toxic.
    texts = [(i, f"{GOOD} {i} {'grumblefoo' if i % 2 else 'fine'} {i * 7919} end") for i in range(400)]
    texts += [(1000, None), (1001, ""), (None, "a b c"), (1002, "a  b c"), (1002, "a  b c")]
    return spark.createDataFrame([(i, text, "s", "1", "2", "3", "4", "5") for i, text in texts], SCHEMA)


def test_toxic_documents_go_and_the_others_keep_their_columns(spark, docs, tables_dir):
    left = corpus_pipeline.drop_toxic(spark, docs, tables_dir)
    assert left.columns == docs.columns and left.exceptAll(docs).isEmpty()
    ids = [r.doc_id for r in left.collect()]
    assert not [i for i in ids if i is not None and i < 400 and i % 2] and len([i for i in ids if i is not None and i < 400]) == 200


def test_one_exact_copy_stays_with_its_columns(spark, docs, tables_dir):
    left = corpus_pipeline.drop_exact_copies(spark, docs, tables_dir)
    assert left.columns == docs.columns and left.exceptAll(docs).isEmpty()
    assert sorted(r.doc_id for r in left.where("doc_id >= 1000 OR doc_id IS NULL").collect()) == [1000, 1002]


def test_stages_pass_on_no_rows(spark, docs, tables_dir):
    for _, apply in corpus_pipeline.STAGES:
        assert apply(spark, docs.limit(0), tables_dir).isEmpty()
