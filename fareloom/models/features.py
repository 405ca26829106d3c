"""Feature vector assembly for the models."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array

from fareloom.config import FEATURES
from fareloom.functions.columns import column
from fareloom.operators.cleaning import drop_missing

VECTOR_COLUMN = "features"


def feature_array(features: Sequence[str] = FEATURES) -> Column:
    """Return the features as an ordered double array. Zone and payment codes are not encoded."""
    return array(*[column(name).cast("double") for name in features])


def build_assembler(features: Sequence[str] = FEATURES) -> VectorAssembler:
    """Build the vector assembler stage. Invalid values are kept, so scoring never drops rows."""
    return VectorAssembler(
        inputCols=list(features), outputCol=VECTOR_COLUMN, handleInvalid="keep"
    )


def assemble(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Drop rows with missing features and add the ``features`` array column."""
    return drop_missing(df, features).withColumn(VECTOR_COLUMN, feature_array(features))
