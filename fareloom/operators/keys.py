"""Generate deterministic surrogate keys that do not depend on file layout."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count

from fareloom.config import TRIP_ID
from fareloom.functions.columns import quoted
from fareloom.functions.hashing import fingerprint
from fareloom.session import get_shuffle_partitions
from fareloom.workspace import materialize_as_parquet

DUPLICATE_INDEX = "_copy"

# Maximum number of duplicates of a row to explode from a single run.
MAX_RUN_LENGTH = 100_000


def with_duplicate_index(df: DataFrame, max_run: int = MAX_RUN_LENGTH) -> DataFrame:
    """Add ``_copy``, a zero-based index within each set of duplicate rows.

    ``row_number`` would send all duplicates of a row to one task, so only their count is shuffled.
    Only rows with more than ``max_run`` duplicates are split into runs and shuffled again.
    """
    columns = [quoted(name) for name in df.columns]
    counts_df = df.groupBy(*columns).agg(count("*").alias("_copies"))
    # An explicit partition count stops AQE from coalescing the runs, which are small in bytes.
    skewed_runs_df = (
        counts_df.filter(col("_copies") > max_run)
        .selectExpr("*", f"explode(sequence(0, _copies - 1, {max_run})) AS _first")
        .repartition(get_shuffle_partitions(df.sparkSession), *columns, "_first")
    )
    runs_df = (
        counts_df.filter(col("_copies") <= max_run)
        .selectExpr("*", "0L AS _first")
        .union(skewed_runs_df)
    )
    indices_sql = f"sequence(_first, least(_first + {max_run}, _copies) - 1)"
    return runs_df.selectExpr(*columns, f"explode({indices_sql}) AS {DUPLICATE_INDEX}")


def with_trip_id(df: DataFrame) -> DataFrame:
    """Add a string ``trip_id`` hashed from each row's values and duplicate index, then materialize.

    This lets key-based splits run on the published files, which have no row number.
    """
    indexed_df = with_duplicate_index(df)
    surrogate_key = concat_ws("-", *map(F.hex, fingerprint(indexed_df.columns)))
    return materialize_as_parquet(
        indexed_df.select(surrogate_key.alias(TRIP_ID), *map(quoted, df.columns)),
        "keyed",
    )
