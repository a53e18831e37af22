"""Aggregate functions that return 0 instead of null for empty input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit


def sum_or_zero(amount: Column | str) -> Column:
    """Return the sum of the non-null amounts, or 0 if there are none."""
    return coalesce(F.sum(amount), lit(0))
