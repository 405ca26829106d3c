"""Read and write CSV files with headers so that values round-trip losslessly.

Files use the standard dialect: UTF-8, with quotes doubled inside quoted fields. Null is written as
an unquoted empty field and an empty string as ``""``, so neither needs a sentinel value.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fareloom.sources import files

_DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}

# Multiline CSV is not splittable, so each file is read by a single task.
MAX_ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, location: str) -> None:
    """Write a directory of CSV files, overwriting any previous output."""
    files.require_replaceable(df.sparkSession, location)
    df.write.options(
        **_DIALECT,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        maxRecordsPerFile=MAX_ROWS_PER_FILE,
    ).csv(location, mode="overwrite")


def write_report(report: DataFrame, location: str) -> None:
    """Write a small report as a directory containing a single CSV file."""
    write_csv(report.coalesce(1), location)


def read_csv(spark: SparkSession, location: str, schema: StructType | str) -> DataFrame:
    """Read :func:`write_csv` output, failing on a header mismatch or malformed record."""
    # Spark replaces unquoted empty fields with ``nullValue``, then parses that string as null. The
    # default would also turn ``""`` into null, so use a random token that matches no real value.
    reader = spark.read.schema(schema).options(
        **_DIALECT,
        lineSep="\n",
        multiLine=True,
        nullValue=uuid.uuid4().hex,
        enforceSchema=False,
        mode="FAILFAST",
    )
    return reader.csv(files.escape_glob(location))


def read_lookup(
    spark: SparkSession,
    location: str,
    schema: StructType | str | None = None,
    null_value: str = "",
) -> DataFrame:
    """Read a lookup table from CSV with a header, inferring the schema unless one is given.

    ``N/A`` is read as a literal string unless it is passed as ``null_value``.
    """
    reader = spark.read.options(**_DIALECT, multiLine=True, nullValue=null_value)
    return reader.csv(
        files.escape_glob(location), schema=schema, inferSchema=schema is None
    )
