"""Jobs that pass valid rows downstream and quarantine invalid rows with a rejection reason."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from fareloom.config import (
    MODEL_COLUMNS,
    PASSENGERS,
    PAYMENT,
    PICKUP_TIME,
    SOURCE_FILE,
    TIP,
    TRIP_ID,
    ZONE_ID,
)
from fareloom.functions.columns import has_column, require_columns
from fareloom.operators.cleaning import clean, get_rejected_trips
from fareloom.operators.layouts import narrow_to_integers
from fareloom.sources.tables import write_table
from fareloom.sources.zone_csv import parse_zone_lines

log = logging.getLogger(__name__)

# Columns that are bigint in the current schema but had other types in the legacy schema.
INTEGER_COLUMNS = (PASSENGERS, "rate_code", PAYMENT)
LEGACY_COLUMNS = (SOURCE_FILE, PICKUP_TIME, "rate_code", TIP, *MODEL_COLUMNS)


def clean_with_quarantine(trips: DataFrame, output: str, quarantine: str) -> DataFrame:
    """Write the modelling table, then quarantine and return the rejected trips with all columns."""
    id_columns = [name for name in (TRIP_ID, SOURCE_FILE) if has_column(trips, name)]
    write_table(clean(trips, keep=id_columns), output)
    return write_table(get_rejected_trips(trips), quarantine)


def conform_legacy(trips: DataFrame, output: str, quarantine: str) -> DataFrame:
    """Cast legacy trips to the current integer types, write them and return the written table.

    Rows that cannot be cast losslessly are quarantined unchanged. Other columns pass through.
    """
    require_columns(trips, LEGACY_COLUMNS)
    converted, rejected = narrow_to_integers(trips, INTEGER_COLUMNS)
    write_table(rejected, quarantine)
    return write_table(converted, output)


def validate_zone_lines(lines: DataFrame, quarantine: str) -> DataFrame:
    """Parse the zone lookup lines and quarantine those without a usable join key.

    Returns all parsed lines with their ``status``.
    """
    parsed = parse_zone_lines(lines)
    rejected = parsed.filter(col(ZONE_ID).isNull()).select(
        "line_no",
        when(col("status") == "ok", "blank_key")
        .otherwise(col("status"))
        .alias("reason"),
        "line_text",
    )
    n_rejected = write_table(rejected, quarantine).count()
    if n_rejected:
        log.warning(
            "%d lookup lines have no usable key; see %s", n_rejected, quarantine
        )
    return parsed.drop("line_text")
