"""Read monthly files from a landing directory, handling schema drift."""

from collections import defaultdict
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import substring_index
from pyspark.sql.types import StructType

from fareloom.concurrency import map_concurrently
from fareloom.config import MONTHLY_PATTERN, SOURCE_FILE
from fareloom.functions.patterns import decode_uri_name, name_matches
from fareloom.operators.layouts import union_all
from fareloom.sources import files
from fareloom.sources.tables import read_table


def list_matching_entries(
    spark: SparkSession, directory: str, pattern: str = MONTHLY_PATTERN
) -> list[str]:
    """Return the sorted names directly under ``directory`` that match, raising if none do."""
    visible = [
        name
        for name in files.list_names(spark, directory)
        if not name.startswith(("_", "."))
    ]
    names = [name for name in visible if name_matches(name, pattern)]
    if not names:
        raise FileNotFoundError(f"no file in {directory} matches {pattern}")
    return names


def read_matching_entries(
    spark: SparkSession, directory: str, pattern: str = MONTHLY_PATTERN
) -> DataFrame:
    """Read all matching entries into one DataFrame, recording the entry name in ``source_file``.

    An entry is a Parquet file or a directory of part files. ``mergeSchema`` fails when a column is
    an integer in one file and a double in another, so entries are grouped by schema and then
    unioned. The plan has one scan per distinct schema, regardless of the file count. The schema of
    the last entry by name determines the column order.
    """
    directory = files.qualify_path(spark, directory)
    names = list_matching_entries(spark, directory, pattern)[::-1]
    schemas = map_concurrently(
        spark,
        lambda name: read_table(spark, files.join_path(directory, name)).schema,
        names,
    )
    names_by_schema: dict[StructType, list[str]] = defaultdict(list)
    for name, schema in zip(names, schemas):
        names_by_schema[schema].append(name)
    return union_all(
        [
            _scan_entries(spark, directory, group, schema)
            for schema, group in names_by_schema.items()
        ]
    )


def entry_name(directory: str, names: list[str] | None = None) -> Column:
    """Extract the name of the entry under ``directory`` that each row was read from.

    ``directory`` must be fully qualified. Pass all possible entry ``names`` to skip URI decoding
    when none of them needs it.
    """
    entry_uri = substring_index("_metadata.file_path", "/", directory.count("/") + 2)
    encoded = substring_index(entry_uri, "/", -1)
    return (
        encoded
        if names and all(quote(name) == name for name in names)
        else decode_uri_name(encoded)
    )


def _scan_entries(
    spark: SparkSession, directory: str, names: list[str], schema: StructType
) -> DataFrame:
    paths = [files.escape_glob(files.join_path(directory, name)) for name in names]
    df = spark.read.schema(schema).parquet(*paths)
    return df.withColumn(SOURCE_FILE, entry_name(directory, names))
