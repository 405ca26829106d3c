"""Evaluate the baseline models: the heuristic tariff, fitted tariffs and route means."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from fareloom.config import DISTANCE, FARE, PICKUP_ZONE, SOURCE_FILE, TRIP_ID
from fareloom.models.route_means import predict_by_route_mean
from fareloom.models.tariff import BASELINE_TARIFF, fit_tariffs
from fareloom.operators import metrics
from fareloom.operators.cleaning import clean
from fareloom.operators.metrics import LABEL, PREDICTION
from fareloom.operators.splits import TEST, TRAIN, filter_split, split_random
from fareloom.queries.preparation import clean_trips
from fareloom.queries.sql import CLEAN_SQL, RULE_OF_THUMB_SQL
from fareloom.sources.tables import load_table

WORST_PER_ZONE = 10

_R2_SQL = """
CASE WHEN min(fare_amount) < max(fare_amount)
     THEN 1 - avg(abs_error ** 2) / var_pop(fare_amount) END
"""


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, MSE, RMSE and R-squared for the heuristic baseline."""
    return metrics.regression_metrics(
        BASELINE_TARIFF.score_fares(clean_trips(spark, data_dir))
    )


REGRESSION_METRICS_SQL = f"""
SELECT count(*) AS n_trips, avg(abs_error) AS mae, avg(abs_error ** 2) AS mse, sqrt(mse) AS rmse,
       {_R2_SQL} AS r2
FROM ({RULE_OF_THUMB_SQL})
"""


def band_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and weighted/macro precision, recall and F1 for heuristic fare bands."""
    return metrics.classification_metrics(
        BASELINE_TARIFF.score_bands(clean_trips(spark, data_dir))
    )


BAND_METRICS_SQL = f"""
WITH bands AS (
    SELECT band, count(*) FILTER (fare_class = band) AS n,
           count(*) FILTER (fare_class = predicted_class) AS correct,
           coalesce(correct / nullif(count(*) FILTER (predicted_class = band), 0), 0) AS p,
           coalesce(correct / nullif(n, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1
    FROM (
        SELECT *, unnest(list_distinct([fare_class, predicted_class])) AS band
        FROM ({RULE_OF_THUMB_SQL})
    )
    GROUP BY band
)
SELECT coalesce(sum(n), 0)::BIGINT AS n_trips, sum(correct) / sum(n) AS accuracy,
       sum(p * n) / sum(n) AS precision_weighted, sum(r * n) / sum(n) AS recall_weighted,
       sum(f1 * n) / sum(n) AS f1_weighted,
       avg(p) AS precision_macro, avg(r) AS recall_macro, avg(f1) AS f1_macro
FROM bands
"""


def band_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fare band confusion matrix for the heuristic baseline."""
    return metrics.confusion_matrix(
        BASELINE_TARIFF.score_bands(clean_trips(spark, data_dir))
    )


BAND_CONFUSION_SQL = f"""
SELECT *,
       coalesce(n_trips / nullif(sum(n_trips) OVER (PARTITION BY true_band), 0), 0)
           AS share_of_true,
       coalesce(n_trips / nullif(sum(n_trips) OVER (PARTITION BY predicted_band), 0), 0)
           AS share_of_predicted
FROM (
    SELECT true_band, predicted_band, count(trip_id) AS n_trips
    FROM (SELECT (i // 3)::INT AS true_band, (i % 3)::INT AS predicted_band FROM range(9) cells(i))
    LEFT JOIN ({RULE_OF_THUMB_SQL}) ON fare_class = true_band AND predicted_class = predicted_band
    GROUP BY ALL
)
"""


def zone_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report error metrics per pickup zone to show where the heuristic baseline performs poorly."""
    return (
        BASELINE_TARIFF.score_fares(clean_trips(spark, data_dir))
        .groupBy(PICKUP_ZONE)
        .agg(
            count("*").alias("n_trips"),
            avg(LABEL).alias("mean_fare"),
            avg(PREDICTION).alias("mean_prediction"),
            *metrics.regression_metric_aggs(names=["mae", "rmse", "r2"]),
        )
    )


ZONE_ERROR_REPORT_SQL = f"""
SELECT pulocationid, count(*) AS n_trips, avg(fare_amount) AS mean_fare,
       avg(prediction) AS mean_prediction, avg(abs_error) AS mae,
       sqrt(avg(abs_error ** 2)) AS rmse, {_R2_SQL} AS r2
FROM ({RULE_OF_THUMB_SQL})
GROUP BY pulocationid
"""


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heuristic baseline's ten largest errors per pickup zone; these dominate MSE."""
    scored = BASELINE_TARIFF.score_fares(clean_trips(spark, data_dir))
    return metrics.get_largest_errors(scored, [PICKUP_ZONE], WORST_PER_ZONE).select(
        PICKUP_ZONE, "error_rank", TRIP_ID, DISTANCE, FARE, PREDICTION, "abs_error"
    )


WORST_PREDICTIONS_SQL = f"""
SELECT pulocationid,
       (row_number() OVER (PARTITION BY pulocationid ORDER BY abs_error DESC, trip_id))::INT
           AS error_rank,
       trip_id, trip_distance, fare_amount, prediction, abs_error
FROM ({RULE_OF_THUMB_SQL})
QUALIFY error_rank <= {WORST_PER_ZONE}
"""


def route_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test set fares using each route's mean fare in the training set."""
    split_df = split_random(clean_trips(spark, data_dir))
    return predict_by_route_mean(
        filter_split(split_df, TRAIN), filter_split(split_df, TEST)
    ).select(TRIP_ID, col(FARE).alias(LABEL), PREDICTION, "basis", "n_train")


ROUTE_MEAN_BASELINE_SQL = f"""
WITH sides AS (
    SELECT *, CASE WHEN ticket >= '33333333' THEN fare_amount END AS known FROM ({CLEAN_SQL})
)
SELECT trip_id, fare_amount AS label,
       coalesce(avg(known) OVER route, avg(known) OVER pickup, avg(known) OVER ()) AS prediction,
       CASE WHEN count(known) OVER route > 0 THEN 'route'
            WHEN count(known) OVER pickup > 0 THEN 'zone' ELSE 'all' END AS basis,
       coalesce(nullif(count(known) OVER route, 0), nullif(count(known) OVER pickup, 0),
                count(known) OVER ()) AS n_train
FROM sides
WINDOW route AS (PARTITION BY pulocationid, dolocationid), pickup AS (PARTITION BY pulocationid)
QUALIFY known IS NULL
"""


def monthly_tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each file's base fare and per-mile rate by minimizing MAE, to track price changes."""
    return fit_tariffs(clean(load_table(spark, data_dir, "trips"), keep=[SOURCE_FILE]))
