"""Test the quality classifier's update rule and held-out predictions. The low-quality text is synthetic."""

import zlib

import numpy as np
import pytest

from hitboard.llm import plans
from hitboard.llm.quality import (
    Ftrl,
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    generate_low_quality_text,
    edge_case_rows,
    generate_prose,
)
from tests.support import assert_rows_equal, create_df, read_table_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_ftrl_matches_adagrad_without_regularization():
    ftrl = Ftrl(alpha=0.5, beta=1, l1=0, l2=0)
    rng = np.random.default_rng(0)
    state = np.zeros((2, 3))
    weights = np.zeros(3)
    squared_gradient_sum = np.zeros(3)

    for features, label in zip(
        rng.normal(size=(50, 3)), rng.integers(0, 2, 50), strict=True
    ):
        ftrl.learn(state, np.arange(3), features, label)
        gradient = (1 / (1 + np.exp(-weights @ features)) - label) * features
        squared_gradient_sum += gradient**2
        weights -= 0.5 * gradient / (1 + np.sqrt(squared_gradient_sum))

    assert ftrl.weights(*state) == pytest.approx(weights)


def test_drops_unseen_low_quality_text_and_keeps_unseen_prose(spark, large_plans):
    train_rows = [
        (
            doc_id,
            (
                generate_low_quality_text(doc_id, 60)
                if doc_id % 5 == 0
                else generate_prose(doc_id, 60)
            ),
        )
        for doc_id in range(200)
    ] + edge_case_rows("twice")
    labels = [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(200)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (9000, 1),
        (777, 0),
    ]
    high_quality_rows = [
        (doc_id, generate_prose(doc_id, num_words))
        for doc_id, num_words in enumerate([12, 100, 30_000] * 3, start=1000)
    ]
    high_quality_rows += [high_quality_rows[0], (None, generate_prose(5000, 50))]
    low_quality_rows = [
        (doc_id, generate_low_quality_text(doc_id, num_words))
        for doc_id, num_words in enumerate([12, 100, 3000] * 4, start=2000)
    ]

    model = train_quality_model(
        create_documents_df(spark, train_rows), create_df(spark, labels, LABELS_SCHEMA)
    )

    assert model.examples == 201 and np.count_nonzero(model.weights) < 0.02 * len(
        model.weights
    )
    assert_rows_equal(
        drop_low_quality(
            create_documents_df(spark, high_quality_rows + low_quality_rows), model
        ),
        [(*row, *CONFLICTING_COLUMNS) for row in high_quality_rows],
    )
    scores = score_quality(
        create_documents_df(spark, edge_case_rows("twice")), model
    ).collect()
    assert len(scores) == len(edge_case_rows("")) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert len({row.score for row in scores if row.doc_id in (9000, 9001, 9002)}) == 1


def test_model_without_labels_gives_neutral_scores_and_keeps_all_documents(spark):
    docs_df = create_documents_df(spark, [(1, "text")])

    model = train_quality_model(docs_df, create_df(spark, [], LABELS_SCHEMA))

    assert_rows_equal(score_quality(docs_df, model), [(1, 0.5)])
    assert drop_low_quality(docs_df, model).count() == 1
    assert score_quality(create_documents_df(spark, []), model).collect() == []


def test_plan_meets_accuracy_threshold_on_held_out_labels(spark, small_tables):
    scores = {
        row.doc_id: row for row in plans.quality_scores(spark, small_tables).collect()
    }

    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in scores.items()
    )
    assert all(row.predicted == (row.score >= 0.7) for row in scores.values())
    held_out = [
        label
        for label in read_table_rows(small_tables, "labels")
        if scores[label["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [
                scores[label["doc_id"]].predicted == label["quality"]
                for label in held_out
            ]
        )
        >= 0.9
    )
