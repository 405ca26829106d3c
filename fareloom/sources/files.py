"""Directory listings and marker files, using the same Hadoop file systems as Spark."""

import os
import re
from itertools import combinations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join_path(directory: str | os.PathLike, name: str) -> str:
    """Return the path of ``name`` inside ``directory``."""
    return f"{os.fspath(directory).rstrip('/')}/{name}"


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the location as a literal path."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, with ``.`` and ``..`` resolved, for path comparisons."""
    file_system, path = resolve(spark, location)
    return file_system.makeQualified(path).toString().rstrip("/")


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    file_system, path = resolve(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a file."""
    file_system, path = resolve(spark, location)
    return file_system.isFile(path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of the files and subdirectories directly under ``directory``."""
    file_system, path = resolve(spark, directory)
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create the directory and its parents if they do not exist."""
    file_system, path = resolve(spark, directory)
    file_system.mkdirs(path)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file to record that the preceding step has completed."""
    file_system, path = resolve(spark, location)
    file_system.create(path).close()


def is_within(spark: SparkSession, location: str, directory: str) -> bool:
    """Return whether the location is ``directory`` itself or is nested under it."""
    return f"{qualify_path(spark, location)}/".startswith(
        f"{qualify_path(spark, directory)}/"
    )


def require_no_overlap(spark: SparkSession, output: str, *others: str) -> None:
    """Raise ``ValueError`` if ``output`` equals, contains or is nested under any of ``others``."""
    for other in others:
        if is_within(spark, other, output) or is_within(spark, output, other):
            raise ValueError(f"{output} and {other} must not overlap")


def require_disjoint_paths(spark: SparkSession, *locations: str) -> None:
    """Raise ``ValueError`` if any two locations overlap."""
    for first, second in combinations(locations, 2):
        require_no_overlap(spark, first, second)


def require_replaceable(
    spark: SparkSession, output: str, parts: str = r"part-|\w+="
) -> None:
    """Raise ``ValueError`` if ``output`` exists and is not a complete or partial job output.

    A job output either has a ``_SUCCESS`` marker or contains only hidden entries and entries whose
    names start with a match for the regex ``parts``.
    """
    if not exists(spark, output) or exists(spark, join_path(output, "_SUCCESS")):
        return
    unexpected = [
        name
        for name in list_names(spark, output)
        if not re.match(f"[_.]|{parts}", name)
    ]
    if unexpected:
        raise ValueError(f"{output} is not an earlier output: it holds {unexpected[0]}")
