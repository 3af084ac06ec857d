"""Test the language model's token counts, probability normalization and improvement on held-out documents."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from hitboard.llm import language_model, plans
from hitboard.llm.language_model import score_documents, train_language_model
from hitboard.llm.log_bilinear import LogBilinear
from tests.llm.made_up import (
    ascii_lower,
    create_documents_df,
    edge_case_rows,
    generate_prose,
    split_words,
)
from tests.support import assert_rows_equal, read_table_rows


def tokenize(text):
    return [*split_words(ascii_lower(text)), None]


def expected_unigram_scores(train_rows, rows):
    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    total = counts.total() + len(counts) + 1
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        yield doc_id, len(token_counts), np.count_nonzero(token_counts), math.fsum(
            math.log10((c + 1) / total) for c in token_counts
        )


@pytest.fixture
def network():
    untrained = LogBilinear(np.array([0.4, 0.3, 0.2, 0.1]), context=2, dimensions=3)
    return untrained.with_state(
        np.random.default_rng(1).normal(0, 0.7, untrained.state.shape)
    )


def test_conditional_probabilities_sum_to_one(network):
    for history in ([4, 4], [4, 0], [3, 1]):
        sequence = np.concatenate([[*history, symbol] for symbol in range(4)])

        assert np.exp(
            network.log_probabilities(sequence, np.arange(2, 12, 3))
        ).sum() == pytest.approx(1, abs=1e-5)


def test_noise_contrastive_gradient_matches_finite_differences(network):
    histories = np.array([[4, 0], [0, 2]])
    targets = np.array([2, 1])
    noise = np.array([[0, 2, 2]])

    def compute_loss(parameters):
        inputs, context_weights, outputs, bias = network._parts(parameters)
        logits = (
            inputs[histories].reshape(2, -1) @ context_weights @ outputs.T
            + bias
            - np.log(3)
        )
        return (
            np.logaddexp(0, -logits[[0, 1], targets]).sum()
            + np.logaddexp(0, logits[:, noise[0]]).sum()
        )

    base_parameters = network.state[0].astype(float)
    numerical_gradient = [
        (compute_loss(base_parameters + step) - compute_loss(base_parameters - step))
        / 2e-5
        for step in 1e-5 * np.eye(len(base_parameters))
    ]
    assert network.gradient(histories, targets, noise) == pytest.approx(
        numerical_gradient, abs=1e-4
    )


def test_counts_are_exact_and_word_order_is_learned(spark, large_plans):
    train_rows = [
        *edge_case_rows("Twice"),
        *(
            (doc_id, "red green blue " * 40 + generate_prose(doc_id, 20))
            for doc_id in range(300)
        ),
    ]
    rows = [
        *edge_case_rows("twice unseen"),
        (1, "red green blue " * 9),
        (2, "red blue green " * 9),
        (3, generate_prose(999, 40_000)),
    ]

    scored_df = score_documents(
        create_documents_df(spark, rows),
        train_language_model(create_documents_df(spark, train_rows)),
        50_000,
    )

    assert_rows_equal(
        scored_df.drop("score"), expected_unigram_scores(train_rows, rows)
    )
    scores = {row.doc_id: row for row in scored_df.collect()}
    assert all(-math.inf < row.score < 0 for row in scores.values())
    assert (
        scores[1].score > scores[1].base_score + 5
        and scores[1].score > scores[2].score + 10
    )


@pytest.mark.parametrize("repeats", [10, 12_000])
def test_trains_for_two_epochs_regardless_of_corpus_size(spark, monkeypatch, repeats):
    original_train = language_model._trained_further
    batch_sizes = []

    def train_spy(network, classes, texts, seed):
        batch_sizes.append(texts.count())
        return original_train(network, classes, texts, seed)

    monkeypatch.setattr(language_model, "_trained_further", train_spy)

    model = train_language_model(
        create_documents_df(
            spark, [(doc_id, "a b c " * repeats) for doc_id in range(30)]
        )
    )

    assert model.train_tokens == 30 * (3 * repeats + 1)
    assert (len(batch_sizes), sum(batch_sizes)) == (6, 60)


def test_handles_empty_input(spark):
    model = train_language_model(create_documents_df(spark, []))

    assert score_documents(create_documents_df(spark, []), model).collect() == []
    (row,) = score_documents(create_documents_df(spark, [(1, "a b")]), model).collect()
    assert row == pytest.approx((1, 3, 0, 0, 3 * math.log10(0.5)))


def test_plan_outperforms_unigram_baseline_on_held_out_documents(spark, small_tables):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(small_tables, "documents")
    ]
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]

    scored_df = plans.language_model_scores(spark, small_tables)

    assert_rows_equal(
        scored_df.select("doc_id", "n_tokens", "n_known", "base_score"),
        expected_unigram_scores(train_rows, rows),
    )
    held_out = scored_df.filter("held_out").collect()
    assert len(held_out) == len(rows) - len(train_rows)
    assert {row.train_tokens for row in held_out} == {
        sum(len(tokenize(text)) for _, text in train_rows)
    }
    assert sum(row.score - row.base_score for row in held_out) > 0.1 * sum(
        row.n_tokens for row in held_out
    )
