"""Model validation jobs. Each job takes cleaned trips that include ``trip_id``."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import pairwise

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import (
    array,
    array_sort,
    avg,
    col,
    collect_set,
    count,
    desc,
    floor,
    inline,
    lit,
    log1p,
    row_number,
    sqrt,
    struct,
)

from fareloom.concurrency import map_concurrently
from fareloom.config import FARE, FEATURES, SOURCE_FILE, TEST_FRACTION, TRIP_ID
from fareloom.models.classifier import (
    LOGISTIC,
    LogisticConfig,
    fit_examples,
    merge_examples,
)
from fareloom.models.fitted import WEIGHT, predict
from fareloom.models.regressor import (
    TREES_50,
    TREES_100,
    GBTConfig,
    errors_by_tree,
    fit_regressor,
)
from fareloom.models.training_set import TrainingSet
from fareloom.operators.metrics import (
    LABEL,
    PREDICTION,
    absolute_error,
    classification_metrics,
    regression_metric_aggs,
)
from fareloom.operators.ranking import build_quota_filter
from fareloom.operators.splits import (
    TEST,
    TRAIN,
    VALIDATION,
    assign_fold,
    allocate_quotas,
    filter_split,
    split_random,
    split_sizes,
    with_permuted,
)
from fareloom.sources.monthly_table import MonthlyTable
from fareloom.sources.tables import create_report_table
from fareloom.workspace import create_scratch_folder, materialize_as_parquet


def compute_learning_curve(
    trips: DataFrame, config: GBTConfig = TREES_100
) -> DataFrame:
    """Compute train and test error after each boosting iteration from a single fit."""
    split_df = split_random(trips)
    train = filter_split(split_df, TRAIN)
    test = filter_split(split_df, TEST)
    fit = fit_regressor(train, config)
    (train_mse,) = errors_by_tree(fit.model, train, ["squared"])
    test_mse, test_mae = errors_by_tree(fit.model, test, ["squared", "absolute"])
    rows = [
        {
            "n_trees": n_trees,
            "train_mse": train_err,
            "test_mse": test_err,
            "test_mae": mae,
        }
        for n_trees, (train_err, test_err, mae) in enumerate(
            zip(train_mse, test_mse, test_mae), 1
        )
    ]
    schema = "n_trees int, train_mse double, test_mse double, test_mae double"
    return create_report_table(trips.sparkSession, rows, schema).select(
        "n_trees",
        lit(fit.n_train).cast("bigint").alias("n_train"),
        lit(test.count()).cast("bigint").alias("n_test"),
        sqrt("train_mse").alias("train_rmse"),
        sqrt("test_mse").alias("test_rmse"),
        "test_mae",
    )


def tune_regressor(
    trips: DataFrame,
    tree_counts: Sequence[int] = (50, 100),
    depths: Sequence[int] = (4, 6),
    config: GBTConfig = TREES_50,
) -> DataFrame:
    """Grid-search tree count and depth, holding out 20% for validation and 20% for a final test.

    A smaller boosted ensemble is a prefix of a larger one, so one fit per depth covers all tree
    counts. Ties are broken by fewer trees, then by lower depth.
    """
    split_df = split_random(trips, validation=TEST_FRACTION)
    sizes = split_sizes(split_df).first().asDict()
    if not sizes["n_validation"]:
        raise ValueError("there are no trips to validate on")
    train = TrainingSet(filter_split(split_df, TRAIN))

    def fit_and_validate(depth: int):
        max_trees_config = replace(config, n_trees=max(tree_counts), depth=depth)
        model = train.fit(max_trees_config).model
        return model, *errors_by_tree(
            model, filter_split(split_df, VALIDATION), ["absolute"]
        )

    fits = dict(
        zip(depths, map_concurrently(trips.sparkSession, fit_and_validate, depths))
    )
    rows = [
        {
            "n_trees": n,
            "depth": depth,
            **sizes,
            "validation_mae": errors[n - 1],
            "chosen": False,
        }
        for n in tree_counts
        for depth, (_, errors) in fits.items()
    ]
    best_row = min(
        rows, key=lambda row: (row["validation_mae"], row["n_trees"], row["depth"])
    )
    model, _ = fits[best_row["depth"]]
    (test_errors,) = errors_by_tree(model, filter_split(split_df, TEST), ["absolute"])
    best_row.update(chosen=True, test_mae=test_errors[best_row["n_trees"] - 1])
    schema = (
        "n_trees int, depth int, n_train bigint, n_validation bigint, n_test bigint, "
        "validation_mae double, chosen boolean, test_mae double"
    )
    return create_report_table(trips.sparkSession, rows, schema)


def cross_validate(
    trips: DataFrame, n_folds: int = 5, config: LogisticConfig = LOGISTIC
) -> DataFrame:
    """Run k-fold cross-validation of the fare band classifier, scanning the trips only once."""
    examples = merge_examples(trips, by=[assign_fold(n_folds).alias("fold")])
    (folds,) = examples.agg(array_sort(collect_set("fold"))).first()

    def evaluate_fold(fold: int) -> dict:
        in_fold = col("fold") == fold
        model = fit_examples(examples.filter(~in_fold), config)
        scored = predict(model.pipeline(), examples.filter(in_fold))
        scores = classification_metrics(scored, weight=WEIGHT).first()
        return {
            "fold": fold,
            "n_train": model.n_trips,
            "n_test": scores.n_trips,
            **scores.asDict(),
        }

    rows = map_concurrently(
        trips.sparkSession, evaluate_fold, folds if len(folds) > 1 else []
    )
    schema = (
        "fold int, n_train bigint, n_test bigint, accuracy double, f1_weighted double, "
        "f1_macro double"
    )
    return create_report_table(trips.sparkSession, rows, schema)


def run_monthly_backtest(trips: DataFrame, config: GBTConfig = TREES_50) -> DataFrame:
    """Train on each ``source_file`` and evaluate on the next against a training-mean baseline.

    The trips are first written partitioned by source file, so each fit scans only its own month.
    """
    spark = trips.sparkSession
    table = MonthlyTable(spark, create_scratch_folder(spark, "backtest"))
    table.replace_files(trips.select(SOURCE_FILE, *FEATURES, FARE))
    stored = table.read()
    months = sorted(stored.groupBy(SOURCE_FILE).agg(avg(FARE)).collect())

    def evaluate(month_pair: tuple[Row, Row]) -> dict:
        (train_file, mean_fare), (test_file, _) = month_pair
        fit = fit_regressor(stored.filter(col(SOURCE_FILE) == train_file), config)
        errors = predict(fit.model, stored.filter(col(SOURCE_FILE) == test_file)).agg(
            count("*").alias("n_test"),
            *regression_metric_aggs(FARE, PREDICTION, ["mae", "rmse"]),
            avg(absolute_error(FARE, lit(mean_fare))).alias("baseline_mae"),
        )
        file_names = {SOURCE_FILE: test_file, "train_file": train_file}
        return {**file_names, "n_train": fit.n_train, **errors.first().asDict()}

    schema = (
        "source_file string, train_file string, n_train bigint, n_test bigint, mae double, "
        "rmse double, baseline_mae double"
    )
    return create_report_table(
        spark, map_concurrently(spark, evaluate, pairwise(months)), schema
    )


def permutation_importance(trips: DataFrame, config: GBTConfig = TREES_50) -> DataFrame:
    """Rank features by the increase in test MAE when each is permuted across trips.

    Each test trip is scored once unmodified and once per permuted feature, in a single pass.
    """
    split_df = split_random(trips)
    model = fit_regressor(filter_split(split_df, TRAIN), config).model

    def build_variant(feature: str | None):
        values = [
            col(f"permuted.{name}" if name == feature else name) for name in FEATURES
        ]
        return struct(lit(feature).cast("string").alias("feature"), *values)

    variants = with_permuted(filter_split(split_df, TEST), FEATURES).select(
        FARE, inline(array(*map(build_variant, [None, *FEATURES])))
    )
    errors = (
        predict(model, variants)
        .groupBy("feature")
        .agg(count("*").alias("n_test"), avg(absolute_error(FARE)).alias("mae"))
    )
    errors_by_feature = {row.feature: row for row in errors.collect()}
    if not errors_by_feature:
        raise ValueError("there are no trips to test on")
    base = errors_by_feature.pop(None)
    rows = [
        {
            "feature": name,
            "n_test": base.n_test,
            "base_mae": base.mae,
            "shuffled_mae": row.mae,
        }
        for name, row in errors_by_feature.items()
    ]
    schema = "feature string, n_test bigint, base_mae double, shuffled_mae double"
    rank_window = Window.partitionBy("n_test").orderBy(desc("shuffled_mae"), "feature")
    report = create_report_table(trips.sparkSession, rows, schema)
    return report.withColumn("importance_rank", row_number().over(rank_window))


def flag_suspect_fares(
    trips: DataFrame, fraction: float = 0.001, config: GBTConfig = TREES_50
) -> DataFrame:
    """Flag the ``ceil(fraction * n)`` fares with the largest absolute error as ``suspect``.

    Each half of the trips is scored by a model trained on the other half to avoid data leakage.
    """
    split_df = split_random(trips, test=0.5)
    fold_a = filter_split(split_df, TEST)
    fold_b = filter_split(split_df, TRAIN)
    model_a, model_b = map_concurrently(
        trips.sparkSession,
        lambda fold: fit_regressor(fold, config).model,
        [fold_a, fold_b],
    )
    out_of_fold = predict(model_b, fold_a).unionByName(predict(model_a, fold_b))
    scored = materialize_as_parquet(
        out_of_fold.select(TRIP_ID, col(FARE).alias(LABEL), PREDICTION), "suspects"
    )
    is_suspect = build_quota_filter(
        scored,
        order=[-absolute_error(), col(TRIP_ID)],
        bucket=floor(-log1p(absolute_error()) * 100),
        quotas=lambda sizes: allocate_quotas(sizes, fraction),
    )
    return scored.withColumn("suspect", is_suspect)
