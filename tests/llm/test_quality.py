import statistics
import zlib

import numpy as np
import pytest

from fareloom.llm import quality, queries
from tests.compare import assert_same_rows, to_tuples
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    stored,
    with_conflicting_columns,
)
from tests.samples import df_from_columns


def test_query_is_accurate_on_held_out_labels(spark, medium_data):
    labels = dict(stored(medium_data, "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, medium_data).collect()
    assert_same_rows(
        [row[:1] for row in rows], stored(medium_data, "documents", "doc_id")
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label in (0, 1):
        held_out = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert statistics.fmean(row.predicted == label for row in held_out) >= 0.9


def test_ranks_from_pairwise_preferences_and_applies_quantile_threshold(spark):
    # The proportion of junk in the synthetic text deliberately increases with the ID.
    rows = [(n, generate_text(120 - n, n) + " ###" * n) for n in range(100)]
    features_df = quality.extract_quality_features(make_documents_df(spark, rows))
    preferences_df = df_from_columns(
        spark, winner=[*range(80), None, 5], loser=[*range(20, 100), 3, 777]
    )
    ranker = quality.fit_ranker(features_df, preferences_df)
    scored = (
        quality.score_quality(features_df, ranker, drop_share=0.25)
        .orderBy("doc_id")
        .collect()
    )
    scores = [row.score for row in scored]
    assert statistics.correlation(range(100), scores, method="ranked") < -0.95
    assert sum(row.predicted for row in scored) == pytest.approx(75, abs=1)


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([1.5, -0.5, 0.0])
    differences = rng.normal(size=(20_000, 3))
    first_wins = differences @ true_weights + rng.logistic(size=20_000) > 0
    winner_minus_loser = np.where(first_wins[:, None], differences, -differences)
    fitted_weights = quality.bradley_terry_weights(winner_minus_loser, 1e-6)
    assert fitted_weights == pytest.approx(true_weights, abs=0.07)


def test_scores_all_documents_with_edge_case_rows_and_labels(spark):
    rows = [*make_edge_case_rows(), (1, generate_text(50, 1)), (2, "buy " * 50)]
    features_df = quality.extract_quality_features(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    labelled_ids = [1, 1, 2, 9007, None, 9001, 404]
    labels_df = df_from_columns(
        spark, doc_id=labelled_ids, quality=[1, 1, 0, 1, 0, None, 0]
    )
    ranker = quality.fit_ranker(features_df, quality.preferences_from_labels(labels_df))
    drop_fraction = quality.tune_drop_fraction(features_df, ranker, labels_df)
    scored = quality.score_quality(features_df, ranker, drop_fraction).collect()
    by_id = {row.doc_id: row for row in scored}
    assert len(scored) == len(rows)
    assert all(0 <= row.score <= 1 for row in scored)
    assert (by_id[1].predicted, by_id[2].predicted) == (1, 0)
    assert by_id[9001].score == by_id[9002].score


@pytest.mark.parametrize("rows", [[], [(1, "a"), (2, None)]])
def test_all_documents_pass_without_labels(spark, rows):
    features_df = quality.extract_quality_features(make_documents_df(spark, rows))
    labels_df = df_from_columns(spark, doc_id=[1], quality=[1]).limit(0)
    ranker = quality.fit_ranker(features_df, quality.preferences_from_labels(labels_df))
    drop_fraction = quality.tune_drop_fraction(features_df, ranker, labels_df)
    scored_df = quality.score_quality(features_df, ranker, drop_fraction)
    assert to_tuples(scored_df.select("predicted")) == [(1,)] * len(rows)
