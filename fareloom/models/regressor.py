"""Gradient-boosted tree regression for the fare.

Trees split only on binned feature values. Under squared error, all trips in one cell of the bin
grid are therefore equivalent to a single row with their mean fare as label and their count as
weight. The trips are scanned only twice, to compute the bin edges and to aggregate the cells. MLlib
then makes its hundreds of passes over the cells, whose number is bounded by the grid size rather
than the data size.
"""

import logging
import math
import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import Bucketizer, SQLTransformer
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from fareloom.config import FARE, FEATURES, SEED
from fareloom.functions.missing import all_finite
from fareloom.models.features import VECTOR_COLUMN, build_assembler
from fareloom.models.fitted import WEIGHT, FitResult, EmptyTrainingSetError
from fareloom.operators.layouts import with_lower_case_names
from fareloom.operators.metrics import LABEL
from fareloom.operators.quantiles import (
    bin_edges_from_distributions,
    feature_distributions,
)
from fareloom.workspace import materialize

log = logging.getLogger(__name__)

# Bounds on cells per task. Below the minimum, scheduling a task costs more than running it.
MIN_CELLS_PER_TASK = 25_000
MAX_CELLS_PER_TASK = 1_000_000

# MLlib squares its number of bins as a 32-bit integer.
MAX_MLLIB_BINS = math.isqrt(2**31 - 1)


@dataclass(frozen=True)
class GBTConfig:
    """Hyperparameters for the gradient-boosted tree regressor."""

    n_trees: int = 50
    depth: int = 6
    step: float = 0.1
    bins: int = 32
    seed: int = SEED

    @property
    def name(self) -> str:
        """The model name used in reports."""
        return f"trees_{self.n_trees}"


TREES_50 = GBTConfig()
TREES_100 = GBTConfig(n_trees=100, bins=256)


@dataclass(frozen=True)
class BinnedExamples:
    """Trips aggregated by grid cell into ``examples``, with the ``stages`` that bin a trip."""

    stages: list[Transformer]
    examples: DataFrame
    n_cells: int
    n_trips: int


def fit_regressor(
    train: DataFrame,
    config: GBTConfig = TREES_50,
    features: Sequence[str] = FEATURES,
    target: str = FARE,
) -> FitResult:
    """Fit gradient-boosted trees to clean trips, ignoring those with an infinite target."""
    start_time = time.perf_counter()
    binned = fill_cells(train, config.bins, features, target)
    return FitResult(
        fit_binned_examples(binned, config),
        binned.n_trips,
        time.perf_counter() - start_time,
    )


def fill_cells(
    train: DataFrame,
    bins: int,
    features: Sequence[str] = FEATURES,
    target: str = FARE,
    distributions: DataFrame | None = None,
) -> BinnedExamples:
    """Bin clean trips and aggregate them into weighted examples that are reusable across fits.

    Pass precomputed feature ``distributions`` to avoid a scan.
    """
    features = [name.lower() for name in features]
    train = train.select(*features, when(all_finite(target), col(target)).alias(LABEL))
    if distributions is None:
        distributions = feature_distributions(train, features)
    binning, bin_cols = _build_binning_stages(
        bin_edges_from_distributions(distributions, features, bins)
    )

    # Casting the mean to float masks rounding differences caused by summation order.
    cells = materialize(
        binning.transform(train)
        .groupBy(*bin_cols)
        .agg(
            count("*").alias("n"),
            count(LABEL).alias(WEIGHT),
            avg(LABEL).cast("float").alias(LABEL),
        )
    )
    n_cells, n_trips, n_valid = cells.agg(
        count(LABEL), F.sum("n"), F.sum(WEIGHT)
    ).first()
    if not n_cells:
        raise EmptyTrainingSetError
    if n_valid < n_trips:
        log.warning(
            "%d trips with an infinite %s get no weight", n_trips - n_valid, target
        )

    assembler = build_assembler(bin_cols)
    partitioned = _repartition_cells(cells.filter(col(WEIGHT) > 0), bin_cols, n_cells)
    examples = materialize(
        assembler.transform(partitioned).select(VECTOR_COLUMN, LABEL, WEIGHT)
    )
    return BinnedExamples([*binning.stages, assembler], examples, n_cells, n_trips)


def fit_binned_examples(
    binned: BinnedExamples, config: GBTConfig = TREES_50
) -> PipelineModel:
    """Fit gradient-boosted trees to examples that were binned with ``config.bins`` bins."""
    # MLlib re-bins the bin indices from a sample of maxBins squared rows, which varies with the
    # number of tasks. With spare bins and a sample that covers all cells, no indices get merged.
    gbt = GBTRegressor(
        labelCol=LABEL,
        weightCol=WEIGHT,
        lossType="squared",
        maxIter=config.n_trees,
        maxDepth=config.depth,
        stepSize=config.step,
        maxBins=max(
            config.bins + 2, min(math.isqrt(binned.n_cells) + 1, MAX_MLLIB_BINS)
        ),
        seed=config.seed,
    )
    return PipelineModel([*binned.stages, gbt.fit(binned.examples)])


def errors_by_tree(
    model: PipelineModel, trips: DataFrame, losses: Sequence[str], target: str = FARE
) -> list[list[float | None]]:
    """Return the mean error per boosting iteration for each loss (``squared`` or ``absolute``).

    One pass per loss evaluates all iterations. The errors are ``None`` if there are no valid trips.
    """
    *binning_stages, assembler, gbt_model = model.stages
    binned = PipelineModel(binning_stages).transform(with_lower_case_names(trips))
    aggregated = materialize(
        binned.groupBy(*assembler.getInputCols(), col(target).alias(LABEL))
        .agg(count("*").alias(WEIGHT))
        .filter(all_finite(LABEL))
    )
    if aggregated.isEmpty():
        return [[None] * gbt_model.getNumTrees for _ in losses]
    examples = assembler.transform(aggregated)
    return [list(gbt_model.evaluateEachIteration(examples, loss)) for loss in losses]


def _repartition_cells(
    cells: DataFrame, keys: Sequence[str], n_cells: int
) -> DataFrame:
    """Repartition and sort cells for MLlib's iterative training.

    Partitioning and row order are independent of the input layout. The partition count affects only
    the summation order, and so at most the tie-break between equally good splits.
    """
    parallelism = cells.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        min(parallelism, math.ceil(n_cells / MIN_CELLS_PER_TASK)),
        math.ceil(n_cells / MAX_CELLS_PER_TASK),
    )
    return cells.repartition(n_partitions, *keys).sortWithinPartitions(*keys)


def _build_binning_stages(
    edges: dict[str, list[float]],
) -> tuple[PipelineModel, list[str]]:
    """Return a pipeline that maps features to bin indices, and the names of the index columns."""
    bucketizer = Bucketizer(
        inputCols=list(edges),
        outputCols=[f"{name}_bin" for name in edges],
        splitsArray=[
            [-math.inf, *(splits or [0.0]), math.inf] for splits in edges.values()
        ],
        handleInvalid="keep",
    )
    # Bucketizer marks its output as categorical. Adding zero drops that column metadata, so the
    # trees treat the bin indices as ordered numeric features.
    numeric_sql = ", ".join(f"`{name}_bin` + 0 AS `{name}_level`" for name in edges)
    strip_metadata = SQLTransformer(statement=f"SELECT *, {numeric_sql} FROM __THIS__")
    return PipelineModel([bucketizer, strip_metadata]), [
        f"{name}_level" for name in edges
    ]
