"""Structured Streaming sources for trip files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fareloom.config import SOURCE_FILE
from fareloom.functions.columns import has_column
from fareloom.functions.patterns import decode_uri_name, name_matches
from fareloom.operators.layouts import union_all
from fareloom.sources import files
from fareloom.sources.landing import entry_name, list_matching_entries

# Process a backlog in batches of about this size, so an interruption loses little work.
MAX_BATCH_BYTES = 2**40

# By default Spark ignores files over a week older than the newest, which could skip a late month.
MAX_FILE_AGE = "36500d"


def read_stream(
    spark: SparkSession,
    location: str,
    schema: StructType | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
    pattern: str | None = None,
    only_present: bool = False,
) -> DataFrame:
    """Stream a single Parquet file or the files arriving in a directory, regardless of age.

    With a ``pattern``, non-matching entries in a landing directory are never opened, but all part
    files of a written table are read. Without a ``schema``, the schemas of the existing files are
    merged, and ``only_present`` defers later entries, whose schemas are unknown, to the next run.
    If the ``source_file`` column is missing, it is set to the name of each row's source entry.
    """
    location = files.qualify_path(spark, location)
    if files.is_file(spark, location):
        # The file source treats a plain path as a directory, but accepts a glob matching one file.
        directory, _, name = location.rpartition("/")
        path = _build_glob(directory, [name])
        source_name = decode_uri_name("_metadata.file_name")
    elif pattern is None or _is_table(spark, location, pattern):
        path = files.escape_glob(location)
        source_name = decode_uri_name("_metadata.file_name")
    else:
        names = list_matching_entries(spark, location, pattern)
        source_name = entry_name(location)
        name_glob = files.escape_glob(pattern).replace(r"\*", "*").replace(r"\?", "?")
        path_glob = files.join_path(files.escape_glob(location), name_glob)
        path = _build_glob(location, names) if only_present else path_glob

    reader = spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge=MAX_FILE_AGE
    )
    trips = reader.schema(
        schema or spark.read.parquet(path, mergeSchema=True).schema
    ).parquet(path)
    return (
        trips
        if has_column(trips, SOURCE_FILE)
        else trips.withColumn(SOURCE_FILE, source_name)
    )


def read_streams(spark: SparkSession, locations: Sequence[str], **options) -> DataFrame:
    """Stream several locations, each with its own schema, and union them under a common schema."""
    return union_all(
        [read_stream(spark, location, **options) for location in locations]
    )


def _build_glob(directory: str, names: Sequence[str]) -> str:
    alternatives = ",".join(
        files.escape_glob(name).replace(",", r"\,") for name in names
    )
    return files.join_path(files.escape_glob(directory), "{" + alternatives + "}")


def _is_table(spark: SparkSession, directory: str, pattern: str) -> bool:
    """Return whether no entry matches ``pattern`` and the data has a ``source_file`` column."""
    if any(name_matches(name, pattern) for name in files.list_names(spark, directory)):
        return False
    return has_column(spark.read.parquet(files.escape_glob(directory)), SOURCE_FILE)
