"""Assign unique, order-preserving row keys so that duplicate ids cannot cause partition skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    count,
    lit,
    monotonically_increasing_id,
)

from fareloom.operators.keys import DUPLICATE_INDEX, with_duplicate_index
from fareloom.workspace import materialize_as_parquet

MAX_ID = 2**63 - 1


def with_row_key(df: DataFrame, key_col: str) -> DataFrame:
    """Add a unique key that orders rows by ``doc_id`` and ``text``, with null ids last.

    If the ids are already unique they are used as the key, which avoids a sort.
    """
    keyed_df = df.withColumn(key_col, coalesce("doc_id", lit(MAX_ID)))
    (max_count,) = (
        keyed_df.groupBy(key_col).agg(count("*").alias("n")).agg(F.max("n")).first()
    )
    return keyed_df if (max_count or 0) <= 1 else with_ordered_id(df, key_col)


def with_ordered_id(df: DataFrame, id_col: str) -> DataFrame:
    """Sort by all columns, nulls last, and materialize with increasing, non-consecutive ids.

    Duplicate rows are indexed first, so range partitioning can split them. This also makes the
    order total, so a retried task assigns the same ids.
    """
    sorted_df = with_duplicate_index(df).orderBy(
        *map(asc_nulls_last, df.columns), DUPLICATE_INDEX
    )
    return materialize_as_parquet(
        sorted_df.drop(DUPLICATE_INDEX).withColumn(
            id_col, monotonically_increasing_id()
        ),
        "numbered",
    )
