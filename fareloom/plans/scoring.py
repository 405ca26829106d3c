"""Save fitted models and use them to score new batches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from fareloom.concurrency import map_concurrently
from fareloom.config import FEATURES
from fareloom.models.classifier import LOGISTIC, LogisticConfig, fit_classifier
from fareloom.models.fitted import load_model, predict, save_model
from fareloom.models.regressor import TREES_50, GBTConfig, fit_regressor
from fareloom.operators.cleaning import clean, is_clean
from fareloom.sources import files
from fareloom.sources.tables import write_table

# Model subdirectory names. Each model's prediction column is ``predicted_<name>``.
FARE_MODEL, BAND_MODEL = "fare", "band"


def fit_and_save(
    trips: DataFrame,
    models_dir: str,
    gbt_config: GBTConfig = TREES_50,
    logistic_config: LogisticConfig = LOGISTIC,
) -> None:
    """Fit the regressor and classifier on all clean trips and save them under ``models_dir``."""
    spark, train = trips.sparkSession, clean(trips)
    fit_fns = {
        FARE_MODEL: lambda: fit_regressor(train, gbt_config),
        BAND_MODEL: lambda: fit_classifier(train, logistic_config),
    }
    map_concurrently(
        spark,
        lambda name: save_model(
            spark, fit_fns[name]().model, files.join_path(models_dir, name)
        ),
        fit_fns,
    )


def score_delivery(batch: DataFrame, models_dir: str, output_path: str) -> DataFrame:
    """Write every trip in the batch with ``scored``, ``predicted_fare`` and ``predicted_band``.

    A trip is scored if its features pass the cleaning rules; a fare is not required. Other trips
    get null predictions. Returns the written table.
    """
    spark = batch.sparkSession
    model_names = (FARE_MODEL, BAND_MODEL)
    model_paths = [files.join_path(models_dir, name) for name in model_names]
    models = map_concurrently(spark, lambda path: load_model(spark, path), model_paths)
    df = batch.withColumn("scored", is_clean(batch, FEATURES))
    for name, model in zip(model_names, models):
        prediction_col = f"predicted_{name}"
        masked_prediction = when(col("scored"), col(prediction_col))
        df = predict(model, df, prediction_col).withColumn(
            prediction_col, masked_prediction
        )
    return write_table(df, output_path)
