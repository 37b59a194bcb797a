"""The insults and group names in these tests are fictional."""

from random import Random

import pytest

from stockwright.llm import queries
from stockwright.llm.toxicity import (
    ToxicityTrainingConfig,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.texts import generate_text, get_fold
from tests.rows import collect_by_key, values


@pytest.fixture(scope="module")
def model(documents):
    rng = Random(1)
    labels = [int(i % 8 == 0) for i in range(400)]
    texts = [
        generate_text(rng, rng.randint(5, 200)) + " Grublet!" * label
        for label in labels
    ]
    return train_toxicity_model(
        documents([*texts, None, "grublet"], toxic=[*labels, 1, None])
    )


def test_held_out_predictions_have_high_precision_and_recall(spark, sample_dir):
    data_dir = sample_dir.with_name("sf0.1")
    scores = queries.toxicity_scores(spark, data_dir).toPandas()
    assert list(scores.held_out) == [
        get_fold(doc_id, 4) == 2 for doc_id in scores.doc_id
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.3)).all()
    )
    held_out = scores[scores.held_out].merge(
        queries.read_table(spark, data_dir, "labels").toPandas()
    )
    true_pos = (held_out.predicted & held_out.toxic).sum()
    assert (
        true_pos > 0.9 * held_out.toxic.sum()
        and true_pos > 0.95 * held_out.predicted.sum()
    )


def test_learns_term_interactions_that_are_not_linearly_separable(documents):
    rng = Random(2)
    phrase_labels = {
        "vermin zorbians": 1,
        "vermin cellar": 0,
        "burn cellar": 1,
        "burn zorbians": 0,
    }

    def make_docs(count):
        phrases = rng.choices(list(phrase_labels), k=count)
        texts = [f"{generate_text(rng, 6)} {phrase}" for phrase in phrases]
        return documents(texts, toxic=[phrase_labels[phrase] for phrase in phrases])

    def evaluate_accuracy(config):
        scored = score_toxicity(
            make_docs(300), train_toxicity_model(make_docs(2000), config), 0.5
        )
        return scored.where("predicted = toxic").count() / 300

    assert evaluate_accuracy(ToxicityTrainingConfig()) > 0.95
    assert evaluate_accuracy(ToxicityTrainingConfig(factor_learning_rate=0)) < 0.7


def test_detects_single_insult_at_end_of_long_text(documents, model):
    long_text = generate_text(Random(3), 300_000)
    scored = score_toxicity(documents([long_text, f"{long_text} GRUBLET"]), model)
    assert collect_by_key(scored, "doc_id", "predicted") == {0: 0, 1: 1}


def test_handles_edge_case_rows(documents, model):
    df = documents(
        [None, "", "grublet", "grublet"], doc_id=[1, None, 3, 3], predicted=["x"] * 4
    )
    scored = score_toxicity(df, model)
    assert values(scored, "doc_id", "predicted") == [(None, 0), (1, 0), (3, 1), (3, 1)]
    assert len(set(values(scored, "score"))) == 2
    assert score_toxicity(documents([]), model).collect() == []


@pytest.mark.parametrize("rows", [0, 2])
def test_scores_are_zero_without_toxic_training_examples(documents, rows):
    trivial_model = train_toxicity_model(
        documents(["fine", "good"], toxic=[0, 0]).limit(rows)
    )
    assert values(
        score_toxicity(documents(["grublet", None]), trivial_model), "score"
    ) == [0, 0]
