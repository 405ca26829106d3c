"""Fit a PII detector and apply it to documents in a single scan without a shuffle."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode_outer, expr, lit, xxhash64

from fareloom.config import SEED
from fareloom.functions.columns import array_sql, double_sql, text_sql
from fareloom.llm.frames import let, prefix_scan_sql
from fareloom.llm.pii.boosting import (
    BoostingConfig,
    fit_calibration,
    fit_trees,
    logistic,
    threshold_for_precision,
)
from fareloom.llm.pii.candidates import PII_TYPES, candidates_sql
from fareloom.llm.pii.features import features_sql

MAX_EXAMPLES = 100_000
CALIBRATE_EVERY = 4
TEXT_OR_EMPTY_SQL = "nvl(text, '')"


@dataclass(frozen=True)
class Detector:
    """SQL for the calibrated probability of a feature array ``f``, and the redaction threshold."""

    chance_sql: str
    threshold: float


def fit_detector(
    annotated_df: DataFrame,
    precision: float = 0.98,
    config: BoostingConfig = BoostingConfig(),
    max_examples: int = MAX_EXAMPLES,
) -> Detector:
    """Fit a detector on up to ``max_examples`` candidates from ``text`` labelled with ``spans``.

    A candidate is positive if a ground-truth span has the same ``kind``, ``start`` and ``end``.
    Candidates strictly inside a ground-truth span are ambiguous and are excluded. A quarter of the
    texts is held out to calibrate the model and choose a threshold that achieves ``precision``.
    With no training examples, the detector selects only spans flagged ``certain``.
    """
    enclosing_spans = (
        "filter(nvl(spans, array()), t -> t.start <= span.start AND t.end >= span.end)"
    )
    is_unambiguous = "forall(around, t -> t.start = span.start AND t.end = span.end)"
    is_positive = "array_contains(around.kind, span.kind)"
    candidates = explode_outer(expr(candidates_sql(TEXT_OR_EMPTY_SQL))).alias("span")
    examples = (
        annotated_df.select(
            xxhash64(lit(SEED), "text").alias("lot"), "spans", candidates
        )
        .selectExpr("lot", "span", f"{enclosing_spans} AS around")
        .filter(f"span IS NOT NULL AND {is_unambiguous}")
        .selectExpr("lot", f"{features_sql()} AS f", f"{is_positive} AS hit")
        .orderBy("lot", "f", "hit")
        .take(max_examples)
    )
    if not examples:
        return Detector(double_sql(0), 1.0)
    text_hashes, features, labels = map(np.array, zip(*examples))
    held_out = text_hashes % CALIBRATE_EVERY == 0
    trees, margins = fit_trees(features, labels, ~held_out, config)
    scale, shift = fit_calibration(margins[held_out], labels[held_out])
    probs = logistic(scale * margins[held_out] + shift)
    probability_sql = (
        f"1 / (1 + exp({double_sql(-scale)} * ({trees}) + {double_sql(-shift)}))"
    )
    return Detector(
        probability_sql, threshold_for_precision(probs, labels[held_out], precision)
    )


def detect_pii(docs: DataFrame, detector: Detector) -> DataFrame:
    """Add the PII ``spans`` and the ``redacted`` text, overwriting any columns with those names.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, a probability
    (``chance``), and a ``certain`` flag set when its format alone identifies it. Flagged spans are
    always kept, even if they overlap. Others must meet the threshold and not be nested in another
    span; if two cover the same range, the more probable one is kept. Spans are ordered by kind and
    start. Redaction replaces them with ``[KIND]``.

    Null text is treated as empty, and long texts are not truncated. Each row is processed
    independently, including duplicates. Empty input returns no rows.
    """
    detected_df = docs.withColumn("spans", expr(_spans_sql(detector)))
    return detected_df.withColumn("redacted", expr(_redacted_sql()))


def _spans_sql(detector: Detector) -> str:
    probability = let("f", features_sql(), detector.chance_sql)
    # The field order sorts each span before those it contains or outranks on the same range.
    scored = f"""
        transform({candidates_sql(TEXT_OR_EMPTY_SQL)}, span -> named_struct(
            'start', span.start, 'minus_end', -span.end, 'learned', NOT span.certain,
            'doubt', if(span.certain, 0D, 1 - {probability}), 'kind', span.kind))
    """
    selected = f"sort_array(filter({scored}, s -> 1 - s.doubt >= {double_sql(detector.threshold)}))"
    running_max_end = prefix_scan_sql(
        "transform(selected, s -> -s.minus_end)", "greatest({}, {})".format
    )
    outermost = "filter(selected, (s, n) -> NOT s.learned OR -s.minus_end > reach[n])"
    pii_types = array_sql(map(text_sql, PII_TYPES))
    sorted_by_type = (
        f"flatten(transform({pii_types}, k -> filter(kept, s -> s.kind = k)))"
    )
    spans = f"""
        transform({let("kept", let("reach", running_max_end, outermost), sorted_by_type)}, s -> named_struct(
            'kind', s.kind, 'start', s.start, 'end', -s.minus_end,
            'chance', 1 - s.doubt, 'certain', NOT s.learned))
    """
    return let("selected", selected, f"if(size(selected) = 0, array(), {spans})")


def _redacted_sql() -> str:
    """Build SQL that replaces the detected spans with ``[KIND]`` placeholders.

    Slices a character array because each ``substring`` call would rescan the text from the start.
    """
    sorted_spans = "sort_array(transform(spans, s -> struct(s.start, s.end, s.kind)))"
    gap = "array_join(slice(chars, reach[n] + 1, s.start - reach[n]), '')"
    segment = f"if(s.start < reach[n], '', {gap} || '[' || upper(s.kind) || ']')"
    segments = f"transform(ordered, (s, n) -> {segment})"
    joined = f"array_join({segments}, '') || substring(text, element_at(reach, -1) + 1)"
    running_max_end = prefix_scan_sql("ordered.end", "greatest({}, {})".format)
    redacted = let(
        "chars",
        "split(text, '')",
        let("ordered", sorted_spans, let("reach", running_max_end, joined)),
    )
    return f"if(size(spans) = 0, {TEXT_OR_EMPTY_SQL}, {redacted})"
