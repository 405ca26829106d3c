"""Baseline for evaluating fitted regressors: predict the mean fare of each trip's route."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct

from fareloom.config import DROPOFF_ZONE, FARE, PICKUP_ZONE
from fareloom.operators.lookup import broadcast_if_small
from fareloom.operators.metrics import PREDICTION
from fareloom.workspace import materialize


def predict_by_route_mean(train: DataFrame, trips: DataFrame) -> DataFrame:
    """Add as ``prediction`` the mean fare at the most specific level that has training trips.

    ``basis`` names that level: ``route``, falling back to the pickup ``zone``, then ``all`` trips.
    ``n_train`` counts the trips averaged. The training trips are scanned once, and the coarser
    means are rolled up from the route totals.
    """
    route_keys = [PICKUP_ZONE, DROPOFF_ZONE]
    totals = materialize(
        train.groupBy(*route_keys).agg(
            count("*").alias("n"), F.sum(FARE).alias("fares")
        )
    )
    mean = expr("sum(fares) / sum(n)")
    n_train = expr("coalesce(sum(n), 0)")
    overall_mean, n_overall, n_routes = totals.agg(mean, n_train, count("*")).first()

    by_route = totals.select(
        *route_keys, _estimate_struct("route", expr("fares / n"), col("n"))
    )
    by_zone = totals.groupBy(PICKUP_ZONE).agg(_estimate_struct("zone", mean, n_train))
    overall = _estimate_struct(
        "all", lit(overall_mean).cast("double"), lit(n_overall).cast("bigint")
    )
    return (
        trips.join(broadcast_if_small(by_route, n_routes), route_keys, "left")
        .join(broadcast_if_small(by_zone, n_routes), PICKUP_ZONE, "left")
        .withColumn("estimate", coalesce("by_route", "by_zone", overall))
        .select(*trips.columns, "estimate.*")
    )


def _estimate_struct(basis: str, mean: Column, n_train: Column) -> Column:
    fields = (
        mean.alias(PREDICTION),
        lit(basis).alias("basis"),
        n_train.alias("n_train"),
    )
    return struct(*fields).alias(f"by_{basis}")
