"""Save train/test splits, compare split methods and check for data leakage."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
)

from fareloom.config import FARE_CLASS, FARE
from fareloom.functions.fares import classify_fare
from fareloom.functions.hashing import fingerprint
from fareloom.operators.layouts import union_all
from fareloom.operators.splits import (
    SPLIT,
    TEST,
    TRAIN,
    split_exact,
    split_random,
    split_sizes,
    split_stratified,
)
from fareloom.sources import files
from fareloom.sources.csv import write_report
from fareloom.sources.tables import write_table


def split_by_band(trips: DataFrame) -> DataFrame:
    """Return an exact train/test split stratified by fare band."""
    return split_stratified(trips, classify_fare())


SPLIT_METHODS = {
    "random": split_random,
    "exact": split_exact,
    "stratified": split_by_band,
}


def save_split(split_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the ``sides`` table, partitioned by split, and a ``sizes`` report to ``output_dir``."""
    written = write_table(
        split_df, files.join_path(output_dir, "sides"), partition_by=[SPLIT]
    )
    write_report(split_sizes(written), files.join_path(output_dir, "sizes"))
    return written


def compare_splits(trips: DataFrame) -> DataFrame:
    """Summarize clean trips by method, split and fare band: count, share of split and mean fare.

    All methods label the same rows, so a single aggregation covers them all.
    """
    for method, split_fn in SPLIT_METHODS.items():
        trips = split_fn(trips).withColumnRenamed(SPLIT, method)
    band_totals = (
        trips.groupBy(classify_fare().alias(FARE_CLASS), *SPLIT_METHODS)
        .agg(count("*").alias("n"), F.sum(FARE).alias("fares"))
        .unpivot([FARE_CLASS, "n", "fares"], list(SPLIT_METHODS), "method", SPLIT)
        .groupBy("method", SPLIT, FARE_CLASS)
        .agg(F.sum("n").alias("n_trips"), F.sum("fares").alias("fares"))
    )
    n_trips = col("n_trips")
    split_size = F.sum(n_trips).over(Window.partitionBy("method", SPLIT))
    stats = {"share": n_trips / split_size, "mean_fare": col("fares") / n_trips}
    return band_totals.withColumns(stats).drop("fares")


def build_leakage_report(
    split_df: DataFrame, match_keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count test rows that have a duplicate in the training set, which inflates model performance.

    ``match_keys`` maps each key's name to the columns that must be equal for two rows to match.
    """

    def measure_leakage(key_name: str, columns: Sequence[str]) -> DataFrame:
        groups = split_df.groupBy(*fingerprint(columns)).agg(
            count_if(col(SPLIT) == TEST).alias("tested"),
            bool_or(col(SPLIT) == TRAIN).alias("trained"),
        )
        n_test = coalesce(F.sum("tested"), lit(0))
        n_leaked = coalesce(F.sum(when(col("trained"), col("tested"))), lit(0))
        return groups.agg(
            lit(key_name).alias("likeness"),
            n_test.alias("n_test"),
            n_leaked.alias("n_seen_in_train"),
            try_divide(n_leaked, n_test).alias("seen_share"),
        )

    return union_all(
        [measure_leakage(name, columns) for name, columns in match_keys.items()]
    )
