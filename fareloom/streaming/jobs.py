"""Streaming jobs. Each takes a stream of raw trips and starts a query that maintains one table.

No job sets a watermark. Trips can arrive weeks late, and a faulty meter can report a timestamp
years in the future, which would advance the watermark past every valid trip. Instead, state holds
one small row per group, so it grows with the date range rather than with trip volume.
"""

from collections.abc import Sequence
from time import sleep

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit

from fareloom.config import (
    FARE_CLASS,
    FARE,
    MONTHLY_PATTERN,
    PASSENGERS,
    PICKUP_TIME,
    PICKUP_ZONE,
    SOURCE_FILE,
    TIP,
    TRIP_ID,
)
from fareloom.functions.columns import text_sql
from fareloom.functions.fares import classify_fare, fare_formula
from fareloom.functions.patterns import column_matches
from fareloom.functions.times import hour_start, month_label
from fareloom.models.fitted import is_saved, load_model, predict, save_model
from fareloom.models.regressor import TREES_50, GBTConfig, fit_regressor
from fareloom.models.tariff import BASELINE_TARIFF, Tariff
from fareloom.operators.cleaning import clean
from fareloom.operators.file_stats import compute_workload_stats
from fareloom.operators.lookup import join_lookup
from fareloom.operators.means import compute_group_mean
from fareloom.operators.metrics import LABEL, PREDICTION, regression_metric_aggs
from fareloom.sources import files
from fareloom.streaming.sinks import (
    StreamingTable,
    Output,
    append_rows,
    publish_totals,
    upsert_groups,
)
from fareloom.streaming.sources import read_streams


def consolidate(
    trips: DataFrame, output: Output, pattern: str = MONTHLY_PATTERN
) -> StreamingTable:
    """Append the rows whose ``source_file`` matches ``pattern``, keeping all columns."""
    return append_rows(trips.filter(column_matches(SOURCE_FILE, pattern)), output)


def consolidate_landing(
    spark: SparkSession,
    locations: Sequence[str],
    output: Output,
    pattern: str = MONTHLY_PATTERN,
) -> DataFrame:
    """Run :func:`consolidate` on landing directories to completion and return the table.

    A stream's schema is fixed at startup, so each run reads only the files its schema was inferred
    from, and a long-running job restarts the query at every interval. Use ``mergeSchema`` to read
    a table that has gained columns.
    """
    while True:
        trips = read_streams(spark, locations, pattern=pattern, only_present=True)
        table = consolidate(trips, Output(output.folder), pattern).finish()
        if output.every is None:
            return table
        sleep(
            spark.sql(f"SELECT INTERVAL {text_sql(output.every)}")
            .first()[0]
            .total_seconds()
        )


def clean_and_enrich(
    trips: DataFrame, zones: DataFrame, output: Output
) -> StreamingTable:
    """Append cleaned trips with their pickup zone, fare class and adjusted fare per person."""
    enriched = join_lookup(clean(trips, keep=[TRIP_ID, TIP]), zones).select(
        TRIP_ID,
        "borough",
        "zone_name",
        FARE,
        classify_fare().alias(FARE_CLASS),
        fare_formula().alias("result"),
    )
    return append_rows(enriched, output)


def mean_fares(trips: DataFrame, output: Output) -> StreamingTable:
    """Maintain the mean fare per passenger count."""
    return upsert_groups(compute_group_mean(trips), [PASSENGERS], output)


def workload_totals(
    trips: DataFrame, zones: DataFrame, output: Output
) -> StreamingTable:
    """Maintain the global aggregates for the six workload queries."""
    totals = compute_workload_stats(trips, zones).drop("mean_formula", "mean_fare")
    return publish_totals(totals, output)


def hourly_zone_fares(trips: DataFrame, output: Output) -> StreamingTable:
    """Maintain count and mean fare per pickup hour and zone for cleaned trips with a pickup time."""
    hourly_stats = (
        clean(trips, keep=[PICKUP_TIME])
        .filter(col(PICKUP_TIME).isNotNull())
        .groupBy(hour_start(PICKUP_TIME).alias("hour_start"), PICKUP_ZONE)
        .agg(count("*").alias("n_trips"), avg(FARE).alias("mean_fare"))
    )
    month = month_label("hour_start")
    return upsert_groups(
        hourly_stats, ["hour_start", PICKUP_ZONE], output, month, max_state_stores=64
    )


def daily_errors(
    trips: DataFrame, output: Output, tariff: Tariff = BASELINE_TARIFF
) -> StreamingTable:
    """Maintain a tariff's fare errors and fare class accuracy per pickup date.

    A price change appears as a step change in these metrics.
    """
    is_correct_class = classify_fare(LABEL) == classify_fare(PREDICTION)
    daily_metrics = (
        tariff.score_fares(clean(trips, keep=[PICKUP_TIME]))
        .groupBy(col(PICKUP_TIME).cast("date").alias("pickup_date"))
        .agg(
            count("*").alias("n_trips"),
            *regression_metric_aggs(names=["mae", "rmse"]),
            avg(is_correct_class.cast("int")).alias("accuracy"),
        )
    )
    year = coalesce(F.year("pickup_date").cast("string"), lit("undated"))
    return upsert_groups(daily_metrics, ["pickup_date"], output, year)


def score_fares(
    trips: DataFrame,
    history: DataFrame,
    output: Output,
    gbt_config: GBTConfig = TREES_50,
) -> StreamingTable:
    """Append a predicted fare for each cleaned trip, using a model trained on ``history``.

    The model is saved next to the output table on the first run and reloaded on every restart.
    """
    spark = trips.sparkSession
    model_path = files.join_path(output.folder, "model")
    if not is_saved(spark, model_path):
        save_model(spark, fit_regressor(clean(history), gbt_config).model, model_path)
    scored = predict(load_model(spark, model_path), clean(trips, keep=[TRIP_ID]))
    return append_rows(
        scored.select(TRIP_ID, col(FARE).alias(LABEL), PREDICTION), output
    )
