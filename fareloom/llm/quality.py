"""Rank documents by quality from pairwise preferences, and threshold the ranking at a quantile.

In the Bradley-Terry model, the probability that one document is preferred to another is the
logistic function of the difference of their strengths. Strength is linear in the text features, so
the fit is a logistic regression on feature differences. Training uses a bounded sample of the
pairs; features, strengths and the quantile are computed over all documents. Texts are read once
and never shuffled.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, broadcast, col, exp, expr, floor, lit, xxhash64

from fareloom.config import SEED
from fareloom.functions.columns import double_sql
from fareloom.llm.batches import to_list_array, map_text_batches
from fareloom.llm.frames import select_id_and_text
from fareloom.llm.text_measures import N_TEXT_FEATURES, compute_text_features
from fareloom.workspace import materialize_as_parquet

MAX_PAIRS = 50_000
MAX_NEWTON_STEPS = 50
# Strengths are binned on an asinh scale, which limits the histogram to a few thousand bins.
BINS_PER_UNIT = 200


@dataclass(frozen=True)
class Ranker:
    """Linear model of document strength: ``intercept + dot(features, weights)``."""

    weights: tuple[float, ...]
    intercept: float

    def strength(self) -> Column:
        terms = (
            f"measures[{i}] * {double_sql(weight)}"
            for i, weight in enumerate(self.weights)
        )
        return expr(" + ".join([double_sql(self.intercept), *terms]))


def extract_quality_features(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id`` and features (``measures``). Null text counts as empty."""

    def featurize_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "measures": to_list_array(compute_text_features(batch["text"])),
        }

    schema = "doc_id long, measures array<float>"
    return materialize_as_parquet(
        map_text_batches(select_id_and_text(docs), featurize_batch, schema),
        "text-measures",
    )


def preferences_from_labels(labels: DataFrame, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """Sample up to ``max_pairs`` pairs of a ``winner`` with ``quality`` 1 and a ``loser`` with 0.

    Rows with a null id or any other label are ignored.
    """

    def sample_ids(quality: int) -> np.ndarray:
        ids = labels.filter(col("quality") == quality).select(
            col("doc_id").cast("long")
        )
        sample = ids.dropna().orderBy(xxhash64(lit(SEED), "doc_id")).limit(max_pairs)
        return sample.toArrow()["doc_id"].to_numpy()

    positive_ids = sample_ids(1)
    negative_ids = sample_ids(0)
    n_pairs = min(max_pairs, len(positive_ids) * len(negative_ids))
    permute = np.random.default_rng(SEED).permutation
    pairs = {
        "winner": np.resize(positive_ids, n_pairs),
        "loser": permute(np.resize(negative_ids, n_pairs)),
    }
    return labels.sparkSession.createDataFrame(pa.table(pairs))


def fit_ranker(
    features_df: DataFrame,
    preferences: DataFrame,
    max_pairs: int = MAX_PAIRS,
    l2_penalty: float = 1e-3,
) -> Ranker:
    """Fit a Bradley-Terry ranker on at most ``max_pairs`` (``winner``, ``loser``) id pairs.

    ``l2_penalty`` regularizes the weights of the standardized features, relative to the mean loss.
    Pairs with an id missing from ``features_df`` are ignored, and feature rows are deduplicated by
    id. If no pairs remain, all documents get the same strength.
    """
    id_cols = [col(name).cast("long") for name in ("winner", "loser")]
    shuffled_pairs = (
        preferences.select(id_cols)
        .dropna()
        .orderBy(xxhash64(lit(SEED), "winner", "loser"))
    )
    pairs = np.column_stack(shuffled_pairs.limit(max_pairs).toArrow().columns)
    sampled_ids = features_df.sparkSession.createDataFrame(
        pa.table({"doc_id": np.unique(pairs)})
    )
    train_df = (
        features_df.join(broadcast(sampled_ids), "doc_id")
        .groupBy("doc_id")
        .agg(F.min("measures"))
    )
    matched_ids, feature_arrays = train_df.toArrow().sort_by("doc_id").columns
    pairs = np.searchsorted(matched_ids, pairs[np.isin(pairs, matched_ids).all(axis=1)])
    if not len(pairs):
        return Ranker((0.0,) * N_TEXT_FEATURES, 0.0)

    features = (
        feature_arrays.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, N_TEXT_FEATURES)
        .astype(float)
    )
    scale = np.maximum(features.std(axis=0), 0.01)
    differences = (features[pairs[:, 0]] - features[pairs[:, 1]]) / scale
    weights = bradley_terry_weights(differences, l2_penalty) / scale
    return Ranker(tuple(weights), -float(features.mean(axis=0) @ weights))


def bradley_terry_weights(differences: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Minimize L2-regularized mean logistic loss on winner-minus-loser rows by Newton's method."""
    n_pairs, n_weights = differences.shape

    def loss(candidate: np.ndarray) -> float:
        log_loss = np.logaddexp(0, -(differences @ candidate)).mean()
        return log_loss + l2_penalty * (candidate @ candidate) / 2

    weights = np.zeros(n_weights)
    for _ in range(MAX_NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = l2_penalty * weights - error_prob @ differences / n_pairs
        hessian = (
            differences.T * (error_prob * (1 - error_prob)) @ differences / n_pairs
        )
        step = np.linalg.solve(hessian + l2_penalty * np.eye(n_weights), gradient)
        if step @ gradient < 1e-12:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights


def tune_drop_fraction(
    features_df: DataFrame, ranker: Ranker, labels: DataFrame
) -> float:
    """Return the fraction of lowest-ranked rows to drop that best matches the ``quality`` labels.

    Ties resolve to the middle candidate. Returns 0 if there are no labels.
    """
    binned = features_df.select("doc_id", _strength_bin(ranker))
    label_gains = labels.filter("quality IN (0, 1)").selectExpr(
        "doc_id", "1 - 2 * quality AS gain"
    )
    bin_totals = binned.join(label_gains, "doc_id").groupBy("bin").agg(F.sum("gain"))
    gain_by_bin = dict(bin_totals.collect())
    if not gain_by_bin:
        return 0.0
    bins, counts = _histogram(features_df, ranker)
    cumulative_gain = np.cumsum([0, *(gain_by_bin.get(bin_id, 0) for bin_id in bins)])
    best_cutoffs = np.flatnonzero(cumulative_gain == cumulative_gain.max())
    return float(
        counts[: best_cutoffs[(len(best_cutoffs) - 1) // 2]].sum() / counts.sum()
    )


def score_quality(
    features_df: DataFrame, ranker: Ranker, drop_share: float, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted`` and ``strength`` for every row.

    The score is the logistic function of the strength, shifted so that the ``drop_share`` quantile
    of all strengths scores ``threshold``; ``predicted`` is 1 at or above the threshold. Strength
    depends only on the text. The cutoff snaps to the nearest gap between bins, so identical texts,
    including duplicate rows, always get the same prediction. Null and empty texts are scored like
    any other. Empty input returns no rows.
    """
    if not 0 <= drop_share <= 1 or not 0 < threshold < 1:
        raise ValueError("the share and the pass mark must lie between 0 and 1")
    shift = math.log(threshold / (1 - threshold)) - _quantile(
        features_df, ranker, drop_share
    )
    score = 1 / (1 + exp(-col("strength") - shift))
    predicted = (score >= threshold).cast("int")
    return features_df.withColumn("strength", ranker.strength()).select(
        "doc_id", score.alias("score"), predicted.alias("predicted"), "strength"
    )


def _strength_bin(ranker: Ranker) -> Column:
    return floor(asinh(ranker.strength()) * BINS_PER_UNIT).alias("bin")


def _histogram(features_df: DataFrame, ranker: Ranker) -> tuple[np.ndarray, np.ndarray]:
    bins, counts = (
        features_df.groupBy(_strength_bin(ranker))
        .count()
        .toArrow()
        .sort_by("bin")
        .columns
    )
    return bins.to_numpy(), counts.to_numpy()


def _quantile(features_df: DataFrame, ranker: Ranker, fraction: float) -> float:
    """Approximate the ``fraction`` quantile of strength with a cutoff between non-empty bins."""
    bins, counts = _histogram(features_df, ranker)
    if not len(bins):
        return 0.0
    cutoffs = [bins[0] - 1, *((bins[:-1] + 1 + bins[1:]) / 2), bins[-1] + 2]
    cumulative_counts = np.cumsum([0, *counts])
    return math.sinh(
        cutoffs[np.abs(cumulative_counts - fraction * counts.sum()).argmin()]
        / BINS_PER_UNIT
    )
