"""Conversions between arrays of doubles and MLlib dense vectors, as column expressions."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F


def to_vector(col: Column | str) -> Column:
    """array<double> -> dense ML vector."""
    return array_to_vector(F.col(col) if isinstance(col, str) else col)


def to_array(col: Column | str) -> Column:
    """ML vector -> array<double>."""
    return vector_to_array(F.col(col) if isinstance(col, str) else col, "float64")
