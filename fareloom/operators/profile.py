"""Profile a table's row count, schema, completeness and cardinality, each in a single scan."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, hll_union_agg

from fareloom.functions.columns import array_sql, quoted, text_sql
from fareloom.functions.missing import is_present_sql

# 2**14 registers give a standard error of 0.8%, in at most 16 kB per sketch.
SKETCH_BITS = 14

# Pre-merge each group's sketches in this many salt buckets, so no single task receives them all.
SKETCH_SALT_BUCKETS = 64


def row_count(df: DataFrame) -> DataFrame:
    """Return a single row with the row count as ``n_rows``."""
    return df.agg(count("*").alias("n_rows"))


def count_non_null_cells(df: DataFrame) -> Column:
    """Return an expression counting the values in each row that are neither null nor NaN."""
    return expr(" + ".join(f"int({is_present_sql(df, name)})" for name in df.columns))


def profile(df: DataFrame) -> DataFrame:
    """Return each column's ``position``, name, ``data_type``, ``n_rows`` and ``n_non_null``."""
    counts_sql = array_sql(
        f"count_if({is_present_sql(df, name)})" for name in df.columns
    )
    return (
        df.selectExpr("count(*) AS n_rows", f"{counts_sql} AS counts")
        .selectExpr("n_rows", "posexplode(counts) AS (index, n_non_null)")
        .selectExpr(
            "index + 1 AS position",
            f"{_element_at_index_sql(df.columns)} AS column_name",
            f"{_element_at_index_sql(dtype for _, dtype in df.dtypes)} AS data_type",
            "n_rows",
            "n_non_null",
        )
    )


def non_null_counts(df: DataFrame) -> DataFrame:
    """Return each ``column_name`` with ``n_non_null``, its count of non-null, non-NaN values."""
    return profile(df).select("column_name", "n_non_null")


def profile_cardinality(df: DataFrame, by: str) -> DataFrame:
    """Compute each column's non-missing and approximate distinct counts, per group and overall.

    The overall rows have null in ``by``, which must not be null in the input. They are computed by
    merging the per-group HyperLogLog sketches, so only sketches are shuffled.
    """
    # Hashing first gives all columns one input type and ensures empty strings are counted. As a
    # separate projection it uses codegen, which the arguments of a sketch aggregate would not.
    hash_exprs = [
        f"if({is_present_sql(df, name)}, xxhash64({quoted(name)}), NULL) AS hash_{index}"
        for index, name in enumerate(df.columns)
    ]
    aggs_sql = array_sql(
        f"struct(count(hash_{index}) AS n, hll_sketch_agg(hash_{index}, {SKETCH_BITS}) AS sketch)"
        for index in range(len(hash_exprs))
    )
    salt_sql = f"spark_partition_id() % {SKETCH_SALT_BUCKETS} AS lane"
    partials_df = (
        df.selectExpr(f"{quoted(by)} AS scope", salt_sql, *hash_exprs)
        .groupBy("scope", "lane")
        .agg(expr(aggs_sql).alias("tallies"))
        .selectExpr("scope", "posexplode(tallies) AS (index, tally)")
        .selectExpr("explode(array(scope, NULL)) AS scope", "index", "tally.*")
    )
    # Placeholders ensure the overall rows are emitted even when the input is empty.
    placeholders_df = df.sparkSession.range(0, len(hash_exprs), 1, 1).toDF("index")
    merged_df = (
        partials_df.unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy("scope", "index")
        .agg(
            expr("coalesce(sum(n), 0) AS n"),
            hll_union_agg("sketch", True).alias("sketch"),
        )
    )
    return merged_df.selectExpr(
        f"scope AS {quoted(by)}",
        f"{_element_at_index_sql(df.columns)} AS column_name",
        "n AS n_non_null",
        "least(hll_sketch_estimate(sketch), n) AS approx_distinct",
    )


def _element_at_index_sql(values: Iterable[str]) -> str:
    return f"{array_sql(map(text_sql, values))}[index]"
