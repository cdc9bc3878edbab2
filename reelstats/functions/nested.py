"""Casts of nested film columns to plain types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_as_text(c="filming_location") -> Column:
    """One text value holding every element in array order, null for a null array.

    The rendering is Spark's cast of an array to string, e.g. ``[Q1, null, Q2]``.
    """
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def as_text_array(c="director") -> Column:
    """The column as ``array<string>``; elements and nulls are kept."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("array<string>")
