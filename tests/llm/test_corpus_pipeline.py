"""The corpus pipeline over small tables with odd rows; all texts are made up."""

import random

import pytest

import corpus_pipeline
from chatlens.llm import quality

WORDS = "the of and land river stone over made bridge mill valley wood old near water field".split()
DOCUMENTS = "doc_id long, text string, source string, n_chars long, score string, n_tokens string"
LABELS = "doc_id long, quality int"


def good(rng, count=80):
    return " ".join(rng.choice(WORDS) for _ in range(count))


def land(spark, folder, texts, labels):
    rows = [(i, t, None, None if t is None else len(t), "clashing name", None) for i, t in texts]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_stages_on_odd_rows(spark, tmp_path):
    rng = random.Random(5)
    texts = [(i, good(rng)) for i in range(60)]
    texts += [(i, " ".join([rng.choice(["buy", "$$$", "###"])] * 80)) for i in range(60, 120)]
    labels = [(i, int(i < 60)) for i in range(120)] + [(0, 1), (None, 1), (5000, None)]
    copied = texts[7][1]
    texts += [(200, copied), (201, copied + " again"), (7, copied), (7, copied),  # copies and repeated rows
              (202, None), (203, ""), (None, good(rng)), (204, good(rng, 30_000)),
              (205, good(rng) + " write to made.up@example.com")]
    folder = land(spark, tmp_path, texts, labels)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    stages = dict(corpus_pipeline.STAGES)

    docs = stages["quality"](spark, docs, folder)
    ids = [r.doc_id for r in docs.collect()]
    assert set(range(60)) <= set(ids) and not set(range(60, 120)) & set(ids) and docs.columns == columns
    docs = stages["near_duplicates"](spark, docs, folder)
    ids = [r.doc_id for r in docs.collect()]
    assert ids.count(7) == 1 and not {200, 201} & set(ids) and {*range(60), 202, 203, 204, 205, None} == set(ids)
    assert docs.columns == columns
    docs = stages["personal_data"](spark, docs, folder)
    found = {r.doc_id: r for r in docs.collect()}
    assert len(found) == len(ids) and docs.columns == columns and found[202].text is None
    assert "made.up@" not in found[205].text and found[205].n_chars == len(found[205].text)
    packed = corpus_pipeline.run(spark, folder).toPandas()
    totals = packed.groupby("doc_id", dropna=False).agg({"length": "sum", "doc_tokens": "max"})
    assert len(totals) == len(ids) and (totals.length == totals.doc_tokens).all()


def test_clean_texts_stay_where_ids_repeat(spark):
    rng = random.Random(6)
    one, other = good(rng), good(rng)
    rows = [(2, other), (5, one), (5, other), (5, one), (None, other), (7, None), (7, ""), (8, "")]
    docs = spark.createDataFrame([(i, t, None, 0, None, None) for i, t in rows], DOCUMENTS)
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(2, other), (5, one), (None, other), (7, None), (7, ""), (8, "")], key=str)


def test_pipeline_of_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, land(spark, tmp_path, [], [])).count() == 0


@pytest.mark.parametrize("copies", [1, 50])
def test_repeated_rows_do_not_outweigh_others(spark, copies):
    rows = [(1, "the river over the land", 1)] * copies + [(2, "buy buy buy", 0), (3, None, 1), (4, "no label", None)]
    model = quality.fit(spark.createDataFrame(rows, "id long, text string, label int"), "text", "label", "id")
    assert sorted(model.labels.tolist()) == [0, 1]
