"""Expressions for converting prepared features to MLlib vectors and extracting predicted probabilities."""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column
from pyspark.sql.functions import col

from paysieve.names import FEATURES, PROBABILITY


def feature_vector(features_col: str = FEATURES) -> Column:
    """Convert a feature array column to an MLlib vector."""
    return array_to_vector(col(features_col))


def positive_probability(probability_col: str = PROBABILITY) -> Column:
    """Extract the positive-class (fraud) probability from a vector of class probabilities."""
    return vector_to_array(col(probability_col))[1]
