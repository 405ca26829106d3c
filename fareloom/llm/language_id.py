"""Identify the language of a text from its character n-grams.

The model is a multinomial logistic regression on hashed TF-IDF features of 1- to 3-grams. It is
trained with FTRL-Proximal and elastic-net penalties (McMahan et al., 2013), which gives sparse
weights, and its probabilities are calibrated by temperature scaling on held-out examples. Document
frequencies are counted over all training texts; the weights are fitted to a bounded sample of them.
Prediction needs no shuffle.
"""

import sys
from dataclasses import dataclass, replace
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, map_from_arrays, pmod, xxhash64

from fareloom.config import SEED
from fareloom.llm.batches import (
    Batches,
    expose_package,
    map_batches,
    map_text_batches,
    sizes_to_offsets,
    reduce_segments,
    run_offsets,
    slice_text_batches,
)
from fareloom.llm.frames import text_or_empty

UNDETERMINED = "und"
MAX_LANGUAGES = 256

MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
N_FEATURES = 1 << FEATURE_BITS
# Limits the rows per slice so that a row index and a feature index pack into 32 bits.
SLICE_BYTES = 1 << 17
# 2^32 divided by the golden ratio, rounded to a prime.
GOLDEN_RATIO_32 = np.uint32(2654435761)

CALIBRATE_EVERY = 5
TEMPERATURES = np.geomspace(0.05, 20, 121)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. ``max_examples`` caps the sample and is split equally between languages."""

    max_examples: int = 4000
    epochs: int = 2
    learning_rate: float = 1.0
    smoothing: float = 0.1
    l1: float = 0.01
    l2: float = 0.01


class Ngrams(NamedTuple):
    """A sparse (CSR) matrix of n-gram counts. Text ``n`` spans ``offsets[n]:offsets[n + 1]``."""

    offsets: np.ndarray
    features: np.ndarray
    counts: np.ndarray

    def tf_idf(self, idf: np.ndarray) -> np.ndarray:
        """Return TF-IDF weights with sublinear term frequency, L2-normalised per text."""
        weights = (1 + np.log(self.counts, dtype=np.float32)) * idf[self.features]
        norms = np.sqrt(reduce_segments(np.add, weights**2, self.offsets))
        return weights / np.repeat(norms, np.diff(self.offsets))


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``weights`` has a row per n-gram hash and a column per language."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, ngrams: Ngrams) -> np.ndarray:
        terms = (
            self.weights.take(ngrams.features, axis=0)
            * ngrams.tf_idf(self.idf)[:, None]
        )
        return (
            reduce_segments(np.add, terms, ngrams.offsets).astype(float)
            / self.temperature
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and probability, or ``und`` and 0 if unknown."""
        labels = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            ngrams, has_letter = count_ngrams(texts)
            probs = _softmax(self.logits(ngrams))[has_letter]
            labels[has_letter], scores[has_letter] = probs.argmax(axis=1), probs.max(
                axis=1
            )
        names = pa.array([*self.languages, UNDETERMINED]).take(labels)
        return pa.StructArray.from_arrays(
            [names, pa.array(scores)], ["lang_pred", "score"]
        )


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Duplicate rows count each time. If no row qualifies, the model has no languages.
    """
    labelled_df = docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    count_rows = (
        labelled_df.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    lang_counts = dict(count_rows)
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"a model can learn at most {MAX_LANGUAGES} languages")
    idf = _compute_idf(labelled_df.select("text"), sum(lang_counts.values()))
    if not lang_counts:
        return LanguageModel((), idf, np.zeros((N_FEATURES, 0), np.float32))

    ngrams, names = _sample_examples(labelled_df, lang_counts, config.max_examples)
    languages, labels = np.unique(names, return_inverse=True)
    is_holdout = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        is_holdout[
            np.flatnonzero(labels == label)[CALIBRATE_EVERY - 1 :: CALIBRATE_EVERY]
        ] = True
    weights = _fit_ftrl(ngrams, idf, labels, np.flatnonzero(~is_holdout), config)
    model = LanguageModel(tuple(languages), idf, weights)
    logits = [
        model.logits(_get_ngram_row(ngrams, row))[0]
        for row in np.flatnonzero(is_holdout)
    ]
    return replace(
        model, temperature=fit_temperature(np.array(logits), labels[is_holdout])
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, overwriting any columns of those names.

    Predictions depend only on the full text, so equal texts get equal results. A text that is null
    or has no letters gets ``und`` and 0, as do all texts if the model has no languages. Ties are
    broken by language name in ascending order. Empty input returns no rows.
    """
    prediction = _prediction(docs.sparkSession, model)
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows predicted in ``languages`` (default: the model's) with at least ``min_score``."""
    allowed_languages = list(model.languages if languages is None else languages)
    prediction = _prediction(docs.sparkSession, model)
    return docs.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def count_ngrams(texts: pa.Array) -> tuple[Ngrams, np.ndarray]:
    """Count the n-grams of lowercased texts with non-letters masked, and flag texts with letters."""
    padding = " " * (MAX_NGRAM_LENGTH - 1)
    padded = [padding + text.lower() for text in texts.to_pylist()]
    sizes = [len(text) for text in padded]
    code_points = _letter_lookup_table().take(
        np.frombuffer("".join([*padded, padding]).encode("utf-32-le"), "<u4")
    )
    row_start_keys = np.arange(len(texts) + 1, dtype=np.uint32) << FEATURE_BITS
    row_keys = np.repeat(row_start_keys[:-1], sizes)

    keys = np.empty((MAX_NGRAM_LENGTH, len(row_keys)), np.uint32)
    hashes = np.ones(len(row_keys), np.uint32)
    for n in range(MAX_NGRAM_LENGTH):
        hashes = (
            (hashes ^ hashes >> 15) + code_points[n : n + len(row_keys)]
        ) * GOLDEN_RATIO_32
        keys[n] = row_keys | hashes >> 32 - FEATURE_BITS
    keys = np.sort(keys, axis=None)
    runs = run_offsets(keys)
    keys = keys[runs[:-1]]
    features = (keys % N_FEATURES).astype(np.int32)
    counts = np.diff(runs).astype(np.int32)
    has_letter = reduce_segments(np.maximum, code_points, sizes_to_offsets(sizes)) > 0
    return Ngrams(np.searchsorted(keys, row_start_keys), features, counts), has_letter


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss, or 1 if there are no examples.

    The labels are Laplace-smoothed, so that a perfectly classified sample does not make the model
    overconfident.
    """
    if not len(labels):
        return 1.0
    n_examples, n_classes = logits.shape
    targets = (np.eye(n_classes)[labels] * n_examples + 1) / (n_examples + n_classes)

    def log_loss(scaled_logits: np.ndarray) -> float:
        return (
            np.logaddexp.reduce(scaled_logits, axis=1).sum()
            - (targets * scaled_logits).sum()
        )

    return float(
        min(TEMPERATURES, key=lambda temperature: log_loss(logits / temperature))
    )


@cache
def _letter_lookup_table() -> np.ndarray:
    """Build a table that maps each code point to itself if it is a letter, and to 0 otherwise."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    return code_points * np.strings.isalpha(code_points.view("<U1"))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _get_ngram_row(ngrams: Ngrams, row: int) -> Ngrams:
    span = slice(*ngrams.offsets[row : row + 2])
    return Ngrams(
        sizes_to_offsets([span.stop - span.start]),
        ngrams.features[span],
        ngrams.counts[span],
    )


def _prediction(spark: SparkSession, model: LanguageModel) -> Column:
    expose_package(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        batches = slice_text_batches([pa.record_batch({"text": texts})], SLICE_BYTES)
        return pa.concat_arrays(
            [broadcast_model.value.predict(batch["text"]) for batch in batches]
        )

    return predict_language(text_or_empty())


def _compute_idf(texts_df: DataFrame, n_texts: int) -> np.ndarray:
    """Compute the smoothed IDF of every feature, pre-aggregating in each task before the shuffle."""

    def count_doc_freqs(batches: Batches) -> Batches:
        counts = np.zeros(N_FEATURES, np.int64)
        for batch in slice_text_batches(batches, SLICE_BYTES):
            np.add.at(counts, count_ngrams(batch["text"])[0].features, 1)
        features = np.flatnonzero(counts)
        yield pa.record_batch({"feature": features, "n": counts[features]})

    partial_counts_df = map_batches(texts_df, count_doc_freqs, "feature long, n long")
    feature_counts = (
        partial_counts_df.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    )
    doc_freqs = np.zeros(N_FEATURES)
    doc_freqs[feature_counts["feature"].to_numpy()] = feature_counts["n"].to_numpy()
    return (1 + np.log((1 + n_texts) / (1 + doc_freqs))).astype(np.float32)


def _sample_examples(
    labelled_df: DataFrame, lang_counts: dict[str, int], limit: int
) -> tuple[Ngrams, np.ndarray]:
    """Return the n-grams and languages of up to ``limit`` rows, sampled and ordered by hash."""
    fractions = lit(
        [limit / len(lang_counts) / count for count in lang_counts.values()]
    )
    fraction = map_from_arrays(lit(list(lang_counts)), fractions)[col("lang")]
    hashed_df = labelled_df.select(
        "lang", "text", xxhash64(lit(SEED), "doc_id", "text").alias("lot")
    )
    sample_df = hashed_df.filter(pmod("lot", lit(1 << 40)) < fraction * (1 << 40))

    def extract_features(batch: pa.RecordBatch) -> dict:
        ngrams, _ = count_ngrams(batch["text"])
        offsets = pa.array(ngrams.offsets, pa.int32())
        return {
            "lot": batch["lot"],
            "lang": batch["lang"],
            "features": pa.ListArray.from_arrays(offsets, ngrams.features),
            "counts": pa.ListArray.from_arrays(offsets, ngrams.counts),
        }

    schema = "lot long, lang string, features array<int>, counts array<int>"
    examples_df = (
        map_text_batches(sample_df, extract_features, schema, SLICE_BYTES)
        .orderBy("lot", "lang")
        .limit(limit)
    )
    _, names, features, counts = (
        column.combine_chunks() for column in examples_df.toArrow().columns
    )
    offsets = sizes_to_offsets(features.value_lengths().to_numpy())
    ngrams = Ngrams(offsets, features.flatten().to_numpy(), counts.flatten().to_numpy())
    return ngrams, names.to_numpy(zero_copy_only=False)


def _fit_ftrl(
    ngrams: Ngrams,
    idf: np.ndarray,
    labels: np.ndarray,
    train_rows: np.ndarray,
    config: TrainingConfig,
) -> np.ndarray:
    """Fit weights by FTRL-Proximal, minimising cumulative linearised loss plus the penalties."""
    shape = N_FEATURES, labels.max() + 1
    linear_accum = np.zeros(shape, np.float32)
    squared_accum = np.zeros(shape, np.float32)

    def solve_weights(linear: np.ndarray, squared: np.ndarray) -> np.ndarray:
        denominator = (
            config.smoothing + np.sqrt(squared)
        ) / config.learning_rate + config.l2
        return (np.clip(linear, -config.l1, config.l1) - linear) / denominator

    for row in np.tile(train_rows, config.epochs):
        example = _get_ngram_row(ngrams, row)
        values = example.tf_idf(idf)
        features = example.features
        linear, squared = linear_accum.take(features, axis=0), squared_accum.take(
            features, axis=0
        )
        weights = solve_weights(linear, squared)
        errors = _softmax(values @ weights)
        errors[labels[row]] -= 1
        gradient = np.outer(values, errors)
        new_squared = squared + gradient**2
        sigma = (np.sqrt(new_squared) - np.sqrt(squared)) / config.learning_rate
        linear_accum[features], squared_accum[features] = (
            linear + gradient - sigma * weights,
            new_squared,
        )
    return solve_weights(linear_accum, squared_accum)
