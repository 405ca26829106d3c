"""Maintain per-file fare sums and counts, so mean fares can be computed without scanning trips."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fareloom.config import PASSENGERS, SOURCE_FILE
from fareloom.operators.means import compute_mean_state, merge_means
from fareloom.sources.monthly_table import MonthlyTable
from fareloom.workspace import materialize


def refresh_summary(summary: MonthlyTable, batch: DataFrame) -> None:
    """Aggregate a batch and overwrite any existing summaries for the same source files."""
    summary.replace_files(
        materialize(compute_mean_state(batch, [SOURCE_FILE, PASSENGERS]))
    )


def mean_fares(summary: DataFrame, drop_null_keys: bool = False) -> DataFrame:
    """Return totals, mean fare and number of source files (``n_files``) per passenger count."""
    if drop_null_keys:
        summary = summary.filter(col(PASSENGERS).isNotNull())
    return merge_means(summary, [PASSENGERS]).withColumnRenamed("n_parts", "n_files")
