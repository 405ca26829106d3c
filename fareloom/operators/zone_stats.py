"""Aggregate statistics for zones, routes and boroughs.

Trips are pre-aggregated by zone before the lookup join. The join then handles only a few rows per
zone, so skewed zones and duplicate lookup keys add negligible cost, and the results still match a
trip-level inner join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from fareloom.config import (
    FARE_CLASS,
    DISTANCE,
    DROPOFF_ZONE,
    FARE,
    PAYMENT,
    PICKUP_ZONE,
    ZONE_ID,
)
from fareloom.functions.fares import classify_fare, fare_formula
from fareloom.operators.lookup import join_lookup
from fareloom.operators.spread import (
    squared_deviation_increment,
    moments,
    sample_stddev,
    stddev_from_squares,
)


def borough_summary(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Summarize clean trips by pickup borough: count, mean fare and distance standard deviation."""
    per_zone = trips.groupBy(PICKUP_ZONE).agg(
        count("*").alias("n"),
        F.sum(FARE).alias("fares"),
        moments(DISTANCE).alias("distances"),
    )
    borough_window = Window.partitionBy("borough").orderBy(PICKUP_ZONE)
    return (
        join_lookup(per_zone, zones)
        .withColumn(
            "squares", squared_deviation_increment(col("distances"), borough_window)
        )
        .groupBy("borough")
        .agg(
            F.sum("n").alias("n_trips"),
            (F.sum("fares") / F.sum("n")).alias("mean_fare"),
            stddev_from_squares(F.sum("squares"), F.sum("n")).alias("distance_stddev"),
        )
    )


def borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Summarize clean trips by pickup and dropoff borough: count, mean fare and mean distance."""
    routes = trips.groupBy(PICKUP_ZONE, DROPOFF_ZONE).agg(
        count("*").alias("n"),
        F.sum(FARE).alias("fares"),
        F.sum(DISTANCE).alias("miles"),
    )
    for join_key, alias in (
        (PICKUP_ZONE, "pickup_borough"),
        (DROPOFF_ZONE, "dropoff_borough"),
    ):
        boroughs = zones.select(ZONE_ID, col("borough").alias(alias))
        routes = join_lookup(routes, boroughs, join_key).drop(ZONE_ID)
    return routes.groupBy("pickup_borough", "dropoff_borough").agg(
        F.sum("n").alias("n_trips"),
        (F.sum("fares") / F.sum("n")).alias("mean_fare"),
        (F.sum("miles") / F.sum("n")).alias("mean_distance"),
    )


def fare_band_distribution(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each fare band's count and share of clean trips per borough and payment type."""
    per_zone = trips.groupBy(
        PICKUP_ZONE, PAYMENT, classify_fare().alias(FARE_CLASS)
    ).count()
    counts = (
        join_lookup(per_zone, zones)
        .groupBy("borough", PAYMENT, FARE_CLASS)
        .agg(F.sum("count").alias("n_trips"))
    )
    group_total = F.sum("n_trips").over(Window.partitionBy("borough", PAYMENT))
    return counts.withColumn("share", col("n_trips") / group_total)


def route_stats(trips: DataFrame) -> DataFrame:
    """Summarize clean trips by route.

    Returns the count, mean fare, distance standard deviation and mean adjusted fare per person.
    """
    return trips.groupBy(PICKUP_ZONE, DROPOFF_ZONE).agg(
        count("*").alias("n_trips"),
        avg(FARE).alias("mean_fare"),
        sample_stddev(DISTANCE).alias("distance_stddev"),
        avg(fare_formula()).alias("mean_formula"),
    )
