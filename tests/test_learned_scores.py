"""Scores from a text model learned from replies, and the enriched topic sent again."""

import json
import random

import numpy as np
import pytest

from chatlens import EMOTIONS
from chatlens.models import learned
from chatlens.plans.chat_reports import parse_messages


@pytest.fixture(scope="module")
def examples(spark):
    """Made-up answers: three words carry the mood, the others none."""
    rng, rows = random.Random(8), []
    moods = {"great": (0.8, "happy"), "awful": (-0.7, "angry"), "odd": (0.1, "surprised")}
    for _ in range(1500):
        word = rng.choice(list(moods))
        text = " ".join(rng.sample([word, *(f"w{rng.randrange(300)}" for _ in range(5))], 6))
        rows.append((text, moods[word][0] + rng.uniform(-0.2, 0.2), moods[word][1]))
    return spark.createDataFrame(rows, "content string, sentiment double, emotion string")


def test_model_beats_the_constant_answer_and_can_be_saved(spark, examples, tmp_path):
    model, report = learned.fit(examples)
    assert report["squared_error"] < 0.5 * report["constant_squared_error"]
    assert report["right_emotions"] > 0.8 > report["constant_right_emotions"] and report["held_out"] > 200
    again, _ = learned.fit(examples.repartition(3))
    learned.save(spark, model, report, str(tmp_path))
    loaded = learned.load(spark, str(tmp_path))
    texts = ["great w1 w2", "awful!", "", "never seen", "ODD odd"]
    assert [model.score(t) for t in texts] == [again.score(t) for t in texts] == [loaded.score(t) for t in texts]
    assert learned.load_report(spark, str(tmp_path)).first().held_out == report["held_out"]


def test_noise_is_answered_by_the_mean(spark):
    rng = random.Random(9)
    rows = [(f"w{rng.randrange(50)} w{rng.randrange(50)}", rng.uniform(-1, 1), rng.choice(EMOTIONS)) for _ in range(800)]
    model, report = learned.fit(spark.createDataFrame(rows, "content string, sentiment double, emotion string"))
    if not model.by_label:
        assert len({model.score(text)[1] for text, *_ in rows}) == 1
    assert report["squared_error"] <= 1.1 * report["constant_squared_error"]


def test_few_or_no_examples(spark, examples):
    assert learned.fit(examples.where("false")) is None
    model, _ = learned.fit(examples.limit(1))
    assert -1 <= model.score("anything")[0] <= 1
