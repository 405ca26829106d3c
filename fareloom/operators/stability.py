"""Detect data drift between incoming trips and the models' training data."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, inline, when

from fareloom.config import MODEL_COLUMNS, SOURCE_FILE
from fareloom.functions.columns import array_sql, double_sql, quoted, text_sql
from fareloom.operators.quantiles import compute_bin_edges

# Conventional thresholds for the population stability index (PSI).
SHIFTED, CHANGED = 0.1, 0.25

# Added to every bin's count, so that an empty bin has a finite logarithm.
SMOOTHING = 0.5


def build_stability_report(
    baseline: DataFrame,
    batch: DataFrame,
    columns: Sequence[str] = MODEL_COLUMNS,
    bins: int = 10,
) -> DataFrame:
    """Compute the PSI of a batch's clean trips against the baseline, per source file and column.

    ``stability_index`` is the sum of ``(new - old) * ln(new / old)``, where ``new`` and ``old`` are
    the batch and baseline proportions in each of the baseline's quantile bins. ``status``
    classifies it as ``stable``, ``shifted`` or ``changed``. Only counts are shuffled.
    """
    edges = compute_bin_edges(baseline, columns, bins)
    proportion_exprs = {
        name: _bin_proportions_sql(name, edges[name][1:]) for name in columns
    }
    expected = baseline.selectExpr(*map(array_sql, proportion_exprs.values())).first()

    def psi_sql(col_name: str, expected_proportions: Sequence[float]) -> str:
        pairs = zip(proportion_exprs[col_name], map(double_sql, expected_proportions))
        psi = " + ".join(f"({new} - {old}) * ln({new} / {old})" for new, old in pairs)
        return f"struct({text_sql(col_name)} AS column_name, {psi} AS stability_index)"

    report = batch.groupBy(SOURCE_FILE).agg(
        count("*").alias("n_trips"),
        inline(expr(array_sql(map(psi_sql, columns, expected)))),
    )
    psi = col("stability_index")
    status = (
        when(psi < SHIFTED, "stable")
        .when(psi < CHANGED, "shifted")
        .otherwise("changed")
    )
    return report.withColumn("status", status)


def _bin_proportions_sql(col_name: str, edges: Sequence[float]) -> list[str]:
    """Return SQL aggregates for each bin's smoothed proportion. The outer bins are open-ended."""
    tail_counts = [
        f"count_if({quoted(col_name)} >= {double_sql(edge)})" for edge in edges
    ]
    smoothing = double_sql(SMOOTHING)
    return [
        f"({n_ge_lower} - {n_ge_upper} + {smoothing}) / (count(*) + {len(edges) + 1} * {smoothing})"
        for n_ge_lower, n_ge_upper in pairwise(["count(*)", *tail_counts, "0"])
    ]
