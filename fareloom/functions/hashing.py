"""Hash expressions for deterministic sampling and record fingerprinting."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from fareloom.config import SEED
from fareloom.functions.columns import quoted


def key_hash(key: str, seed: int = SEED) -> Column:
    """Return the hex MD5 of ``<seed>:<key>`` as a deterministic pseudo-random value per row.

    Unlike ``rand``, it is stable across runs, retries and file layouts, and can be reproduced
    outside Spark.
    """
    return expr(f"md5('{seed:d}:' || string({quoted(key)}))")


def fingerprint(names: Sequence[str]) -> list[Column]:
    """Return two 64-bit hashes that together identify the values in the named columns.

    The probability of any collision among a trillion distinct records is below 1e-14. Spark's
    hash functions skip nulls, so each value is prefixed with a null indicator.
    """
    hash_args = ", ".join(
        f"{col_sql} IS NULL, {col_sql}" for col_sql in map(quoted, names)
    )
    return [
        expr(f"xxhash64({salt}, {hash_args}) AS fingerprint_{salt}") for salt in (1, 2)
    ]
