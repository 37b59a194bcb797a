from collections import Counter
from itertools import islice
from math import log10
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from stockwright.llm import queries
from stockwright.llm.ngrams import (
    FilterShape,
    score_texts,
    train_ngram_model,
    unigram_scores,
)
from stockwright.llm.ngrams.bloom import REPEATS, BloomFilter, build_slice
from stockwright.llm.ngrams.counting import find_frequent_ngrams, map_ngram_counts
from stockwright.llm.ngrams.tokens import tokenize_and_hash, ngrams_by_order
from stockwright.llm.support import exchange, execution
from tests.llm import brute_force
from tests.llm.texts import generate_text, get_fold
from tests.rows import collect_by_key, values


def tokens_of(text):
    return [
        *brute_force.WHITESPACE_TOKEN_PATTERN.findall(brute_force.lower_ascii(text)),
        None,
    ]


def reference_unigram_scores(texts, train_texts):
    counts = Counter(token for text in train_texts for token in tokens_of(text))
    mass = counts.total() + 0.5 * (len(counts) + 1)
    return {
        doc_id: (
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            pytest.approx(
                sum(log10((counts[token] + 0.5) / mass) for token in tokens), rel=1e-10
            ),
        )
        for doc_id, tokens in zip(texts, map(tokens_of, texts.values()))
    }


def ngrams_by_token(text):
    """Yield the n-grams ending at each token, shortest first."""
    padded = [None, *tokens_of(text)]
    for end in range(2, len(padded) + 1):
        yield [tuple(padded[end - size : end]) for size in (1, 2, 3) if size <= end]


def reference_trigram_scorer(corpus):
    counts = Counter(
        gram for text in corpus for grams in ngrams_by_token(text) for gram in grams
    )
    totals = Counter()
    followers = Counter(gram[:-1] for gram in counts)
    for gram, count in counts.items():
        totals[gram[:-1]] += count

    def probability(grams):
        prob = 1 / (followers[()] + 1)
        for gram in (gram for gram in grams if gram[:-1] in totals):
            prob = (max(counts[gram] - 1, 0) + followers[gram[:-1]] * prob) / totals[
                gram[:-1]
            ]
        return prob

    return lambda text: sum(
        log10(probability(grams)) for grams in ngrams_by_token(text)
    )


def test_query_matches_unigram_and_approximates_trigram_scores(
    spark, sample_dir, sample_texts
):
    train_texts = [
        text for doc_id, text in sample_texts.items() if get_fold(doc_id, 5) != 1
    ]
    rows = queries.language_model_scores(spark, sample_dir).collect()
    assert {row[0]: row[2:6] for row in rows} == reference_unigram_scores(
        sample_texts, train_texts
    )
    assert all(row.held_out == (get_fold(row.doc_id, 5) == 1) for row in rows)

    held_out = [row for row in rows if row.held_out]
    scorer = reference_trigram_scorer(train_texts)
    error = sum(abs(row.score - scorer(sample_texts[row.doc_id])) for row in held_out)
    assert error < 0.03 * sum(row.n_tokens for row in held_out)
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_oversized_filter_gives_exact_probabilities_for_small_counts(documents):
    train_texts = ["a b c", "A b c", "a b d", "e", "e"]
    texts = ["a b c", "c b a", "a b x", "e", ""]
    model = train_ngram_model(
        documents(train_texts), shape=FilterShape(1.2, bits_per_entry=256)
    )
    scores = collect_by_key(score_texts(documents(texts), model), "doc_id", "score")
    scorer = reference_trigram_scorer(train_texts)
    assert scores == {
        doc_id: pytest.approx(scorer(text)) for doc_id, text in enumerate(texts)
    }


def test_training_shuffles_once_to_count_and_once_to_build_filter(
    documents, monkeypatch
):
    plans, original_pin = [], execution.pin

    def pin_spy(df):
        plans.append(str(df._jdf.queryExecution().executedPlan()))
        return original_pin(df)

    monkeypatch.setattr(execution, "pin", pin_spy)
    train_ngram_model(documents(["a b c d", "a b c e"]), order=4)
    assert "".join(plans).count("REPARTITION_BY") == 2


@pytest.mark.parametrize(("order", "slices"), [(1, 3), (2, 1), (3, 1), (3, 9), (5, 9)])
def test_counts_derived_from_longer_ngrams_are_exact_on_edge_cases(
    documents, order, slices
):
    rng = Random(4)
    texts = [generate_text(rng, 40) for _ in range(30)] * 2 + [
        None,
        "",
        " ",
        "x",
        "x y",
        "x " * 400,
    ]
    texts += [
        " ".join(f"of the {generate_text(rng, 1)}" for _ in range(200)),
        "of the",
        "the of",
    ]

    def to_columns(grams):
        hashes = (array.view(np.int64) for array in (grams.keys, grams.contexts))
        yield np.full(len(grams.keys), grams.length), *hashes, grams.counts

    schema = "length int, key long, context long, n long"
    result = map_ngram_counts(
        documents(texts).repartition(3), order, slices, to_columns, schema
    )
    expected = Counter()
    by_order = islice(ngrams_by_order(*tokenize_and_hash(pa.array(texts))), order)
    for length, grams in enumerate(by_order, 1):
        keys, contexts = (
            array[grams.exists].view(np.int64).tolist() for array in grams[:2]
        )
        expected.update((length, *gram) for gram in zip(keys, contexts))
    assert values(result, *result.columns) == sorted(
        (*gram, n) for gram, n in expected.items()
    )


def test_ngrams_with_frequent_context_are_distributed_across_shards(documents):
    df = documents(
        " ".join(f"of the w{doc_id}-{n}" for n in range(100)) for doc_id in range(40)
    )
    per_shard_df = map_ngram_counts(
        df,
        3,
        8,
        lambda grams: [([grams.length], [len(grams.keys)])],
        "length int, kinds long",
    )
    distinct_counts = values(per_shard_df.filter("length = 3"), "kinds")
    assert max(distinct_counts) < sum(distinct_counts) / 8


def test_frequent_ngram_list_is_bounded_at_any_scale(documents, monkeypatch):
    monkeypatch.setattr("stockwright.llm.ngrams.counting.MAX_FREQUENT", 10)
    df = documents([" ".join(f"of the w{n}" for n in range(300))] * 8)
    assert 3 <= len(find_frequent_ngrams(df, longest=2, slices=10**9)) <= 20


def test_scores_match_when_filter_is_too_large_to_broadcast(documents, monkeypatch):
    monkeypatch.setattr(exchange, "shard_count", lambda texts: 9)
    rng = Random(1)
    df = documents([None, "x " * 900, *(generate_text(rng, 80) for _ in range(200))])
    for train_df in (df.filter("doc_id < 150"), df.filter("doc_id = 1")):
        model = train_ngram_model(train_df)
        results = (
            score_texts(df, model, max_broadcast_bytes=limit)
            for limit in (0, model.size)
        )
        sharded, broadcast = (
            collect_by_key(res, "doc_id", "n_tokens", "score") for res in results
        )
        assert sharded == broadcast and broadcast[1][1] > -10


@pytest.mark.parametrize("max_broadcast_tokens", [0, 30])
def test_unigram_scores_match_when_rare_tokens_are_joined(
    documents, max_broadcast_tokens
):
    rng = Random(2)
    texts = [generate_text(rng, 50) for _ in range(60)]
    result = unigram_scores(
        documents(texts),
        documents(texts[:40]),
        max_broadcast_tokens=max_broadcast_tokens,
    )
    assert collect_by_key(result, *result.columns) == reference_unigram_scores(
        dict(enumerate(texts)), texts[:40]
    )


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(1)
    shape = FilterShape()
    keys = rng.integers(2**64, size=60_000, dtype=np.uint64)
    counts = np.append(rng.zipf(1.7, 30_000), np.zeros(30_000, int))
    words = build_slice(keys, [counts, 0 * counts, 0 * counts], shape)
    levels = BloomFilter(words, np.array([0, len(words)])).levels(REPEATS, keys)
    level_errors = levels - shape.level_of(counts)
    assert level_errors.min() == 0 and (level_errors > 0).mean() < 0.02
    ratios = shape.count_of(shape.level_of(counts[:30_000])) / counts[:30_000]
    assert 0.7 < ratios.min() and ratios.max() < 1.42


def test_handles_edge_case_rows(documents):
    texts = [None, "", "a b", "a b", generate_text(Random(3), 300_000)]
    df = documents(texts, doc_id=[None, 1, 2, 2, 3], score=["x"] * 5, row=["x"] * 5)
    expected_lengths = [(None, 1), (1, 1), (2, 3), (2, 3), (3, 300_001)]
    for result in (score_texts(df, train_ngram_model(df)), unigram_scores(df, df)):
        actual = values(result, "doc_id", "n_tokens", result.columns[-1])
        assert [row[:2] for row in actual] == expected_lengths
        assert actual[0][2] == actual[1][2] < 0 and actual[2] == actual[3]


def test_empty_training_set_scores_zero_and_empty_input_returns_no_rows(documents):
    empty_df = documents([])
    text_df = documents(["a b"])
    model = train_ngram_model(empty_df)
    assert values(score_texts(text_df, model), "score") == [0]
    assert values(unigram_scores(text_df, empty_df), "n_known", "base_score") == [
        (0, 0)
    ]
    assert (
        score_texts(empty_df, model).collect()
        == unigram_scores(empty_df, text_df).collect()
        == []
    )
