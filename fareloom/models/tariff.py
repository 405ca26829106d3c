"""Linear tariffs (a base fare plus a price per mile), fitted by least absolute deviations.

The fit uses aggregation and iterative disaggregation (Park and Klabjan, 2016). Each pass aggregates
the trips into cells that lie entirely on one side of the current line. This yields both the line's
exact error and the minimum error of any line on the cell centroids. Averaging cannot increase the
error, so the latter is a lower bound on the optimum. A file has converged when the gap between the
two is within tolerance, which usually takes two or three passes. Otherwise its next line is the
best fit to the centroids. Cells are also split by all earlier lines, so no line is proposed twice.
"""

import logging
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from fareloom.config import DISTANCE, FARE, SOURCE_FILE
from fareloom.functions.columns import column, double_sql
from fareloom.functions.fares import classify_fare
from fareloom.functions.missing import all_finite
from fareloom.models.median_line import fit_lad_line
from fareloom.operators.lookup import broadcast_if_small
from fareloom.operators.metrics import LABEL, PREDICTION
from fareloom.workspace import materialize

log = logging.getLogger(__name__)

# Convergence tolerances for the gap between a fit's error and the lower bound on the optimum.
RELATIVE_GAP = 2e-4
ABSOLUTE_GAP = 2e-7
MAX_PASSES = 50

# Bins per factor of e in distance and in error. Both scales are logarithmic, so a file has a few
# thousand cells regardless of its trip count.
_DISTANCE_STEPS = 6
_ERROR_STEPS = 8

# Bins stop shrinking below these fractions of the distance range and of the typical error.
_MIN_DISTANCE_BIN_WIDTH = 0.0001
_MIN_ERROR_BIN_WIDTH = 0.05


@dataclass(frozen=True)
class Tariff:
    """A fare model that is linear in distance."""

    base_fare: float
    per_mile: float

    def price(self, distance: Column | str = DISTANCE) -> Column:
        """Return the fare for a distance."""
        return self.base_fare + self.per_mile * column(distance)

    def score_fares(self, trips: DataFrame) -> DataFrame:
        """Add the true fare as ``label`` and this tariff's price as ``prediction``."""
        return trips.withColumns({LABEL: col(FARE), PREDICTION: self.price()})

    def score_bands(self, trips: DataFrame) -> DataFrame:
        """Add the true fare's band as ``label`` and the price's band as ``prediction``."""
        return trips.withColumns(
            {LABEL: classify_fare(), PREDICTION: classify_fare(self.price())}
        )


# A fixed baseline that needs no fitting, so its errors are comparable across zones and over time.
BASELINE_TARIFF = Tariff(base_fare=7.5, per_mile=3.5)


def fit_tariffs(trips: DataFrame) -> DataFrame:
    """Fit ``base_fare`` and ``per_mile`` to each file's clean trips, with ``n_trips`` and ``mae``.

    All files are fitted in the same passes. Trips with an infinite fare or distance are counted but
    excluded from the fit and from ``mae``. A file with only such trips gets a null tariff.
    """
    points = materialize(
        trips.groupBy(SOURCE_FILE, DISTANCE, FARE)
        .count()
        .toDF(SOURCE_FILE, "x", "y", "weight")
    ).withColumn("finite", all_finite("x", "y"))
    if n_invalid := points.filter("NOT finite").agg(F.sum("weight")).first()[0]:
        log.warning(
            "%d trips with an infinite fare or distance get no weight", n_invalid
        )
    fits = points.groupBy(SOURCE_FILE).agg(
        expr("sum(weight) AS n_trips"),
        expr("min(x) FILTER (WHERE finite) AS shortest"),
        expr("max(x) FILTER (WHERE finite) AS longest"),
        expr("array(struct(0D AS base_fare, 0D AS per_mile)) AS lines"),
        expr("avg(abs(y)) FILTER (WHERE finite) AS usual_error"),
        expr("double(NULL) AS mae"),
        expr("NOT bool_or(finite) AS done"),
    )
    converged = []
    for _ in range(MAX_PASSES):
        fits = materialize(fits)
        converged.append(fits.filter("done"))
        pending = fits.filter("NOT done")
        n_pending = pending.count()
        if not n_pending:
            break
        fits = _refine_fits(
            points.filter("finite"), broadcast_if_small(pending, n_pending)
        )
    else:
        raise RuntimeError(f"the tariff fit did not converge in {MAX_PASSES} passes")
    return (
        reduce(DataFrame.unionByName, converged)
        .selectExpr("*", "if(mae IS NULL, NULL, element_at(lines, -1)) AS line")
        .select(SOURCE_FILE, "n_trips", "line.*", "mae")
    )


def _refine_fits(points: DataFrame, fits: DataFrame) -> DataFrame:
    """Evaluate each file's latest line and append a new candidate unless the fit has converged."""

    def fit_centroids(cells: pa.Table) -> pa.Table:
        x, y, weight, error = (
            cells[name].to_numpy() for name in ("x", "y", "weight", "error")
        )
        values = (*fit_lad_line(x, y, weight), error.sum() / weight.sum())
        columns = [cells[SOURCE_FILE][:1], *([value] for value in values)]
        return pa.table(
            columns, names=[SOURCE_FILE, "base_fare", "per_mile", "bound", "mae"]
        )

    schema = f"{SOURCE_FILE} string, base_fare double, per_mile double, bound double, mae double"
    candidates = (
        _aggregate_cells(points.join(fits, SOURCE_FILE))
        .groupBy(SOURCE_FILE)
        .applyInArrow(fit_centroids, schema)
    )
    tolerance = (
        f"greatest(bound * {double_sql(RELATIVE_GAP)}, {double_sql(ABSOLUTE_GAP)})"
    )
    return candidates.join(fits.drop("mae", "done"), SOURCE_FILE).selectExpr(
        SOURCE_FILE,
        "n_trips",
        "shortest",
        "longest",
        "mae",
        "bound AS usual_error",
        f"mae - bound <= {tolerance} AS done",
        "if(done, lines, array_append(lines, struct(base_fare, per_mile))) AS lines",
    )


def _aggregate_cells(points: DataFrame) -> DataFrame:
    """Compute each cell's centroid, weight and total absolute error.

    Cells are finest near the current line.
    """
    scaled_distance = "try_divide(x - shortest, longest - shortest)"
    scaled_error = f"error / greatest(usual_error, {double_sql(ABSOLUTE_GAP)})"
    binned = points.selectExpr(
        "*",
        "transform(lines, line -> y - (line.base_fare + line.per_mile * x)) AS errors",
        "abs(element_at(errors, -1)) AS error",
        "transform(errors, signed -> signed >= 0) AS sides",
        f"floor(asinh({scaled_distance} / {_MIN_DISTANCE_BIN_WIDTH}) * {_DISTANCE_STEPS}) AS distance_step",
        f"floor(asinh({scaled_error} / {_MIN_ERROR_BIN_WIDTH}) * {_ERROR_STEPS}) AS error_step",
    )
    cells = binned.groupBy(SOURCE_FILE, "sides", "distance_step", "error_step").agg(
        # Average the offsets from the minimum distance, so that equal distances give exactly
        # equal centroids.
        expr("min(shortest) + sum(weight * (x - shortest)) / sum(weight) AS x"),
        expr("sum(weight * y) / sum(weight) AS y"),
        expr("sum(weight) AS weight"),
        expr("sum(weight * error) AS error"),
    )
    return cells.select(SOURCE_FILE, "x", "y", "weight", "error")
