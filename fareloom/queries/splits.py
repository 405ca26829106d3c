"""Split the clean trips into train and test sets."""

from pyspark.sql import DataFrame, SparkSession

from fareloom.config import FARE_CLASS, FEATURES, TRIP_ID
from fareloom.functions.fares import classify_fare
from fareloom.operators import splits
from fareloom.operators.audits import get_source_columns
from fareloom.operators.cleaning import clean, is_clean
from fareloom.plans.splitting import compare_splits, build_leakage_report, save_split
from fareloom.queries.preparation import clean_trips
from fareloom.queries.sql import CLEAN_SQL
from fareloom.sources.tables import load_table
from fareloom.workspace import create_scratch_folder


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each clean trip independently to train or test (about 80/20) and save the split."""
    split_df = splits.split_random(clean_trips(spark, data_dir))
    return save_split(split_df, create_scratch_folder(spark, "split")).select(
        TRIP_ID, splits.SPLIT
    )


SPLIT_RANDOM_SQL = f"""
SELECT trip_id, CASE WHEN ticket < '33333333' THEN 'test' ELSE 'train' END AS split
FROM ({CLEAN_SQL})
"""


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clean trips in the train and test sets of the random split."""
    split_df = splits.split_random(clean_trips(spark, data_dir))
    return splits.split_sizes(split_df).drop("n_validation")


SPLIT_SIZES_SQL = f"""
SELECT count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test
FROM ({SPLIT_RANDOM_SQL})
"""


def split_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 20% of the clean trips, rounded up, as the test set."""
    return splits.split_exact(clean_trips(spark, data_dir).select(TRIP_ID))


SPLIT_EXACT_SQL = f"""
SELECT trip_id,
       CASE WHEN row_number() OVER (ORDER BY ticket, trip_id) <= (count(*) OVER () + 4) // 5
            THEN 'test' ELSE 'train' END AS split
FROM ({CLEAN_SQL})
"""


def split_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 20% of the clean trips, rounded up, stratified by fare class."""
    fare_classes = clean_trips(spark, data_dir).select(
        TRIP_ID, classify_fare().alias(FARE_CLASS)
    )
    return splits.split_stratified(fare_classes, FARE_CLASS)


SPLIT_STRATIFIED_SQL = f"""
WITH clean AS ({CLEAN_SQL}),
bands AS (
    SELECT fare_class, count(*) AS m, sum(count(*)) OVER () AS n, (n + 4) // 5 AS t
    FROM clean GROUP BY fare_class
),
quotas AS (
    SELECT fare_class,
           t * m // n + (row_number() OVER (ORDER BY t * m % n DESC, fare_class)
                         <= t - sum(t * m // n) OVER ())::INT AS places
    FROM bands
)
SELECT trip_id, fare_class,
       CASE WHEN row_number() OVER (PARTITION BY fare_class ORDER BY ticket, trip_id) <= places
            THEN 'test' ELSE 'train' END AS split
FROM clean JOIN quotas USING (fare_class)
"""


def split_keyless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the clean legacy-schema trips, which have no key, about 80/20."""
    return splits.split_keyless(clean(load_table(spark, data_dir, "trips_legacy")))


def split_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three keyed split methods by train/test size, class balance and mean fare."""
    return compare_splits(clean_trips(spark, data_dir))


SPLIT_BALANCE_REPORT_SQL = f"""
SELECT method, split, fare_class, count(*) AS n_trips,
       count(*) / sum(count(*)) OVER (PARTITION BY method, split) AS share,
       avg(fare_amount) AS mean_fare
FROM (
    SELECT 'random' AS method, trip_id, split FROM ({SPLIT_RANDOM_SQL})
    UNION ALL SELECT 'exact', trip_id, split FROM ({SPLIT_EXACT_SQL})
    UNION ALL SELECT 'stratified', trip_id, split FROM ({SPLIT_STRATIFIED_SQL})
)
JOIN ({CLEAN_SQL}) USING (trip_id)
GROUP BY method, split, fare_class
"""


def split_leakage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test trips that have a duplicate record or identical features in the train set."""
    trips = load_table(spark, data_dir, "trips")
    split_df = splits.split_random(trips.filter(is_clean(trips)))
    return build_leakage_report(
        split_df, {"record": get_source_columns(trips), "features": FEATURES}
    )


SPLIT_LEAKAGE_REPORT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{match_type}' AS likeness, coalesce(sum(tested), 0)::BIGINT AS n_test,
           coalesce(sum(tested) FILTER (tested < copies), 0)::BIGINT AS n_seen_in_train,
           n_seen_in_train / nullif(n_test, 0) AS seen_share
    FROM (
        SELECT {match_columns}, count(*) AS copies, count(*) FILTER (ticket < '33333333') AS tested
        FROM ({CLEAN_SQL}) GROUP BY ALL
    )
    """
    for match_type, match_columns in (
        ("record", "* EXCLUDE (trip_id, source_file, ticket)"),
        ("features", ", ".join(FEATURES)),
    )
)
