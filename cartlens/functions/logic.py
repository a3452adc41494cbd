"""Helpers for combining boolean column expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR, returning false if there are none."""
    return reduce(or_, conditions, F.lit(False))
