"""Find the records that are misdated, sent again, corrected or taken back."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from fareloom.config import (
    DISTANCE,
    DROPOFF_TIME,
    DROPOFF_ZONE,
    FARE,
    PICKUP_TIME,
    PICKUP_ZONE,
    SOURCE_FILE,
    TRIP_ID,
)
from fareloom.functions.hashing import fingerprint
from fareloom.functions.missing import nan_to_null
from fareloom.functions.times import month_label, month_start
from fareloom.operators.cleaning import is_clean
from fareloom.operators.lookup import filter_by_keys

# The source has no key for a ride, so these stand in for one.
RIDE_COLUMNS = (PICKUP_TIME, DROPOFF_TIME, PICKUP_ZONE, DROPOFF_ZONE, DISTANCE)


def get_source_columns(trips: DataFrame) -> list[str]:
    """The columns that the meter sent, as opposed to those given to a row when it landed."""
    return [
        name for name in trips.columns if name.lower() not in (TRIP_ID, SOURCE_FILE)
    ]


def audit_files(trips: DataFrame) -> DataFrame:
    """Count each file's undated trips, its trips from other months and its resent records.

    A record is resent if a row with a lower ``trip_id``, in any file, has the same
    :func:`record_columns`. A month is foreign if its label is not part of the file's name.
    """
    months = trips.groupBy(SOURCE_FILE, month_start(PICKUP_TIME).alias("month")).agg(
        count("*").alias("n"),
        F.min(PICKUP_TIME).alias("first"),
        F.max(PICKUP_TIME).alias("last"),
    )
    undated = col("month").isNull()
    foreign = ~col(SOURCE_FILE).contains(month_label("month"))
    dates = months.groupBy(SOURCE_FILE).agg(
        F.sum("n").alias("n_rows"),
        F.sum(when(undated, col("n")).otherwise(0)).alias("n_undated"),
        F.sum(when(foreign, col("n")).otherwise(0)).alias("n_outside_month"),
        F.min("first").alias("first_pickup"),
        F.max("last").alias("last_pickup"),
    )
    audited = dates.join(
        _count_first_occurrences(trips), xxhash64(SOURCE_FILE) == col("file_id"), "left"
    )
    return audited.select(
        SOURCE_FILE,
        "n_rows",
        "n_undated",
        "n_outside_month",
        (col("n_rows") - coalesce("n_originals", lit(0))).alias("n_repeats"),
        "first_pickup",
        "last_pickup",
    )


def compute_reissue_changes(stored: DataFrame, delivery: DataFrame) -> DataFrame:
    """Count the records that each delivered file would keep, remove and add, and sum the change.

    A reissue numbers its rows afresh, so they are compared by content, copy for copy. A corrected
    record counts as one removed and one added. Only the stored issues of delivered files are read.
    """
    earlier = filter_by_keys(stored, delivery.select(SOURCE_FILE).distinct())
    issues = earlier.withColumn("is_new", lit(False)).unionByName(
        delivery.withColumn("is_new", lit(True))
    )
    records = issues.groupBy(SOURCE_FILE, *fingerprint(get_source_columns(stored))).agg(
        count_if(~col("is_new")).alias("before"),
        count_if("is_new").alias("after"),
        F.max(nan_to_null(FARE)).alias("fare"),
    )
    before, after = col("before"), col("after")
    both = least(before, after)
    fare_change = F.sum(when(after != before, (after - before) * col("fare")))
    return records.groupBy(SOURCE_FILE).agg(
        F.sum(both).alias("n_unchanged"),
        F.sum(before - both).alias("n_removed"),
        F.sum(after - both).alias("n_added"),
        coalesce(fare_change, lit(0.0)).alias("fare_change"),
    )


def summarize_reversed_fares(trips: DataFrame) -> DataFrame:
    """Count per pickup month the clean charges that a later record took back, and their sum.

    A reversal repeats a ride with its fare negated. Cleaning drops the reversal but keeps the
    charge, so the models learn from fares that were never paid. Charges that cleaning drops anyway
    do not count. Each reversal cancels one charge of its ride; the two kinds are counted per ride,
    and no pairs are ever formed.
    """
    fare = nan_to_null(FARE)
    rides = (
        trips.filter(fare != 0)
        .groupBy(*RIDE_COLUMNS, F.abs(fare).alias("amount"))
        .agg(
            count_if(is_clean(trips)).alias("charges"),
            count_if(fare < 0).alias("reversals"),
        )
    )
    cancelled = least("charges", "reversals")
    months = rides.groupBy(month_start(PICKUP_TIME).alias("pickup_month")).agg(
        F.sum("charges").alias("n_charges"),
        F.sum("reversals").alias("n_reversals"),
        F.sum(cancelled).alias("n_cancelled"),
        F.sum(when(cancelled > 0, cancelled * col("amount"))).alias("cancelled_fares"),
    )
    return months.fillna({"cancelled_fares": 0.0})


def _count_first_occurrences(trips: DataFrame) -> DataFrame:
    """Count the records that each file was the first to hold.

    Records and file names travel as hashes, so the shuffle carries 32 bytes per record and the
    aggregate stays a hash aggregate. Copies within a task are merged before they are sent.
    """
    return (
        trips.groupBy(*fingerprint(get_source_columns(trips)))
        .agg(min_by(xxhash64(SOURCE_FILE), TRIP_ID).alias("file_id"))
        .groupBy("file_id")
        .agg(count("*").alias("n_originals"))
    )
