"""File name helpers, with consistent glob matching for folder listings and file name columns.

``*`` matches any sequence of characters and ``?`` matches exactly one. Patterns match the whole
name, are case-sensitive and never match files in subfolders.
"""

import fnmatch

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, url_decode

from fareloom.functions.columns import column

_GLOB_TO_LIKE = str.maketrans(
    {"*": "%", "?": "_", "%": r"\%", "_": r"\_", "\\": "\\\\"}
)


def name_matches(name: str, pattern: str) -> bool:
    """Check whether a file name matches the glob pattern."""
    return "/" not in name and fnmatch.fnmatchcase(name, pattern.replace("[", "[[]"))


def column_matches(name_col: Column | str, pattern: str) -> Column:
    """Return true where a file name column matches the glob pattern."""
    name_col = column(name_col)
    return name_col.like(pattern.translate(_GLOB_TO_LIKE)) & ~name_col.contains("/")


def decode_uri_name(name_col: Column | str) -> Column:
    """Decode a percent-encoded file name from Spark's ``_metadata`` to its on-disk form."""
    # A plus sign is literal in a path, but ``url_decode`` would decode it as a space.
    return url_decode(replace(name_col, lit("+"), lit("%2B")))
