"""Column expressions for fare calculations."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import isnan, lit, try_divide, when

from fareloom.config import FARE_CLASS_THRESHOLDS, FARE, PASSENGERS, TIP
from fareloom.functions.columns import column
from fareloom.functions.missing import nan_to_null


def fare_formula(
    fare: Column | str = FARE,
    tip: Column | str = TIP,
    passengers: Column | str = PASSENGERS,
    factor: float = 1.5,
) -> Column:
    """Compute the marked-up revenue per occupant: ``(fare + tip) * factor / (passengers + 1)``.

    The result is null if an input is missing or the divisor is zero.
    """
    revenue = nan_to_null(fare) + nan_to_null(tip)
    return try_divide(revenue * factor, nan_to_null(passengers).cast("double") + 1)


def classify_fare(
    fare: Column | str = FARE, cuts: Sequence[float] = FARE_CLASS_THRESHOLDS
) -> Column:
    """Return a fare's band (the number of ``cuts`` at or below it), or null if it is missing."""
    fare = column(fare)
    band = when(fare.isNull() | isnan(fare), lit(None).cast("int"))
    for index, threshold in enumerate(sorted(cuts)):
        band = band.when(fare < threshold, index)
    return band.otherwise(len(cuts))
