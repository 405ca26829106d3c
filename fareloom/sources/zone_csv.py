"""Read and write the zone lookup CSV, with a strict parser that reports why a line is invalid.

Spark's CSV reader silently repairs stray quotes and pads short lines. A lookup repaired that way
assigns trips to the wrong borough, so malformed lines are quarantined instead.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    trim,
    when,
)

from fareloom.config import ZONE_ID
from fareloom.sources import files
from fareloom.sources.csv import read_lookup, write_csv

# Maps each lookup column to its CSV header, in file order.
CSV_HEADERS = {
    ZONE_ID: "LocationID",
    "borough": "Borough",
    "zone_name": "Zone",
    "service_zone": "service_zone",
}

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = r"\A" + ",".join([_FIELD_PATTERN] * len(CSV_HEADERS)) + r"\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_HEADER_PATTERN = re.compile(
    rf'\ufeff?("?) *{CSV_HEADERS[ZONE_ID]} *\1(,|$)', re.IGNORECASE
)


def read_zones(spark: SparkSession, location: str) -> DataFrame:
    """Read a well-formed zone lookup and rename its CSV headers to the internal column names."""
    column_mapping = {header: name for name, header in CSV_HEADERS.items()}
    return read_lookup(spark, location).withColumnsRenamed(column_mapping)


def write_zones(zones: DataFrame, location: str) -> None:
    """Write a zone lookup as CSV with the standard headers."""
    write_csv(zones.select(*CSV_HEADERS).toDF(*CSV_HEADERS.values()), location)


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read a text file into ``line_no`` and ``line_text`` columns.

    Line numbers start at 1. If the file is large enough to be split, they increase but have gaps.
    """
    return spark.read.text(files.escape_glob(location)).select(
        (monotonically_increasing_id() + 1).alias("line_no"),
        col("value").alias("line_text"),
    )


def parse_zone_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-empty line after the header into typed fields and a ``status``.

    The status is ``bad_shape`` unless the line has exactly four well-formed fields, ``bad_key`` if
    the first is neither blank nor a 64-bit integer, and otherwise ``ok``. Empty fields become null
    and all other text is preserved. ``line_text`` is kept so invalid lines can be quarantined.
    """
    key_text = trim(_extract_field(1))
    key = when(key_text.rlike(_INTEGER_PATTERN), key_text.try_cast("bigint"))
    status = (
        when(~col("line_text").rlike(_RECORD_PATTERN), "bad_shape")
        .when((key_text != "") & key.isNull(), "bad_key")
        .otherwise("ok")
    )
    records = _skip_header(lines).filter(col("line_text") != "")
    return records.select(
        "line_no",
        key.alias(ZONE_ID),
        *[
            _extract_field(index).alias(name)
            for index, name in enumerate(CSV_HEADERS, start=1)
            if index > 1
        ],
        status.alias("status"),
        "line_text",
    )


def _skip_header(lines: DataFrame) -> DataFrame:
    header = lines.orderBy("line_no").first()
    if header is None:
        return lines
    if not _HEADER_PATTERN.match(header.line_text):
        raise ValueError(
            f"a lookup begins with {CSV_HEADERS[ZONE_ID]}, not {header.line_text!r}"
        )
    return lines.filter(col("line_no") > header.line_no)


def _extract_field(index: int) -> Column:
    raw = regexp_extract("line_text", _RECORD_PATTERN, index)
    unquoted = replace(raw.substr(lit(2), length(raw) - 2), lit('""'), lit('"'))
    text = when(raw.startswith('"'), unquoted).otherwise(raw)
    return when(~raw.isin("", '""'), text)
