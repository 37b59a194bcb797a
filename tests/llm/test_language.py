import tracemalloc
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import lit

from stockwright.llm import language, queries
from stockwright.llm.language import (
    LanguageTraining,
    identify_languages,
    train_language_model,
)
from tests.llm.texts import generate_text, get_fold
from tests.rows import values

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ki ko ta to mi na",
    "bb": "sch ung ein ich ber ta",
    "cc": "да но ли ст ра",
}


@pytest.fixture(scope="module")
def labelled(documents):
    rng = Random(1)
    labels = ["aa"] * 150 + ["bb"] * 40 + ["cc"] * 3
    texts = [generate_text(rng, 30, SYLLABLES[label]) for label in labels]
    return documents([*texts, None, "unlabelled"], lang=[*labels, "dd", None])


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled)


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_dir):
    ground_truth_df = queries.read_table(spark, sample_dir, "documents")
    predictions = (
        queries.language_predictions(spark, sample_dir)
        .join(ground_truth_df, "doc_id")
        .toPandas()
    )
    assert len(predictions) == ground_truth_df.count()
    assert list(predictions.held_out) == [
        get_fold(doc_id, 4) == 2 for doc_id in predictions.doc_id
    ]
    held_out = predictions[predictions.held_out]
    accuracy = (held_out.lang == held_out.lang_pred).mean()
    assert accuracy > 0.98 and held_out.score.mean() == pytest.approx(
        accuracy, abs=0.02
    )


def test_handles_edge_case_rows(documents, model):
    long_text = "kaki " * 100 + "schung einich " * 200_000
    texts = [None, "", "12 + 3 = ½", "ДАНО", "ДАНО", long_text]
    edge_case_df = documents(
        texts, doc_id=[1, 2, None, 4, 4, 5], score=["old"] * 6, extra=list(range(6))
    )
    result = identify_languages(edge_case_df, model)
    assert result.columns == ["doc_id", "text", "score", "extra", "lang_pred"]
    actual = values(result, "extra", "lang_pred", "score")
    assert [lang for _, lang, _ in actual] == ["und", "und", "und", "cc", "cc", "bb"]
    assert [0.34 < score <= 1 for *_, score in actual] == [False] * 3 + [True] * 3


def test_handles_empty_training_and_prediction_inputs(documents, labelled, model):
    empty_model = train_language_model(labelled.limit(0))
    assert values(
        identify_languages(documents(["kaki"]), empty_model), "lang_pred"
    ) == ["und"]
    assert identify_languages(documents([]), model).collect() == []


def test_single_language_model_predicts_with_full_confidence(documents):
    df = documents(["kaki"], lang=["aa"])
    result = identify_languages(df, train_language_model(df))
    assert values(result, "lang_pred", "score") == [("aa", 1.0)]


def test_model_is_independent_of_ids_and_partitioning(labelled, model):
    retrained = train_language_model(
        labelled.withColumn("doc_id", lit(0)).repartition(3)
    )
    assert model.languages == ["aa", "bb", "cc"]
    assert (
        np.array_equal(retrained.weights, model.weights)
        and retrained.temperature == model.temperature
    )


def test_stronger_l1_penalty_selects_fewer_features(labelled, model):
    sparse_model = train_language_model(labelled, LanguageTraining(l1=2.0))
    assert 0 < len(sparse_model.active) < len(model.active) / 2


def test_ngrams_span_chunks_but_not_documents(monkeypatch):
    texts = ["Abab\nab", "", None, "é😀" * 9]
    monkeypatch.setattr(language, "CHARACTERS_AT_ONCE", 5)
    counts = language.count_ngrams(pa.array(texts))
    for row, text in enumerate(texts):
        padded = f" {text or ''} ".lower().replace("\n", " ")
        ngrams = Counter(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
        assert sorted(counts.take(np.array([row])).values) == sorted(ngrams.values())


def plain_feature(gram):
    hash_value = 0
    for char in gram:
        hash_value = (
            ((hash_value ^ hash_value >> 15) + max(ord(char), 32)) * 0x9E3779B1 % 2**32
        )
    return hash_value >> (32 - language.FEATURE_BITS)


@pytest.mark.parametrize("at_once", [1, 7, 300, language.CHARACTERS_AT_ONCE])
def test_features_are_independent_of_chunk_size(monkeypatch, at_once):
    texts = [
        None,
        "",
        "",
        "a",
        "a",
        "\0\tİẞ",
        generate_text(Random(2), 40),
        None,
        "é😀" * 9,
        " ",
    ]
    monkeypatch.setattr(language, "CHARACTERS_AT_ONCE", at_once)
    counts = language.count_ngrams(pa.array(texts))
    for row, text in enumerate(pc.utf8_lower(texts).to_pylist()):
        padded = f" {text or ''} "
        ngrams = (
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
        _, features, feature_counts = counts.take(np.array([row]))
        assert list(zip(features, feature_counts)) == sorted(
            Counter(map(plain_feature, ngrams)).items()
        )
    assert list(language.count_ngrams(pa.array([], pa.string())).offsets) == [0]


@pytest.mark.parametrize("rows", [1, 250])
def test_ngram_counting_has_bounded_memory_overhead(rows):
    texts = pa.array(["kaki mina " * (100_000 // rows)] * rows)
    tracemalloc.start()
    language.count_ngrams(texts)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 20 * texts.nbytes


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 2, 5000)
    labels = (rng.random(5000) < 1 / (1 + np.exp(-margins))).astype(int)
    logits = np.stack([np.zeros(5000), 3 * margins], axis=1)
    assert language.fit_temperature(logits, labels) == pytest.approx(3, rel=0.1)
