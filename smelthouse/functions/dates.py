"""Column expressions for yyyymmdd integer dates, month buckets and audit timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    convert_timezone,
    expr,
    lit,
    localtimestamp,
    trunc,
    when,
)

# Maximum number of days in each month, indexed from 1.
_MONTH_LENGTHS = "array(0, 31, 29, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)"


def date_from_number(column: str, strict: bool = False) -> Column:
    """Parse a yyyymmdd integer as a date, returning null unless it has eight digits.

    Invalid eight-digit dates, such as 20250230, also return null, or fail the query if ``strict``.
    Arithmetic is over ten times faster here than casting to a string and parsing. The expression
    is kept short because Spark inlines it into every filter on the date, and the JVM won't
    JIT-compile large methods.
    """
    quoted_col = f"`{column}`"
    year = f"{quoted_col} div 10000"
    month = f"{quoted_col} div 100 % 100"
    day = f"{quoted_col} % 100"
    # Reject February 29 in non-leap years: year % 4 in (1, 2, 3) or year % 400 in (100, 200, 300).
    is_valid_date = f"""
        {day} BETWEEN 1 AND get({_MONTH_LENGTHS}, int({month}))
        AND {quoted_col} % 40000 NOT IN (10229, 20229, 30229)
        AND {quoted_col} % 4000000 NOT IN (1000229, 2000229, 3000229)
    """
    on_invalid = (
        f"raise_error('impossible date in {column}: ' || {quoted_col})"
        if strict
        else "NULL"
    )
    parsed = f"IF({is_valid_date}, make_date({year}, {month}, {day}), {on_invalid})"
    return expr(f"IF({quoted_col} BETWEEN 10000000 AND 99999999, {parsed}, NULL)")


def impossible_date(column: str) -> Column:
    """Return the value if it has eight digits but is not a valid date, otherwise null."""
    value = col(column)
    has_eight_digits = value.between(10_000_000, 99_999_999)
    return when(has_eight_digits & date_from_number(column).isNull(), value)


def number_from_date(column: str) -> Column:
    """Convert a date to a yyyymmdd integer."""
    return expr(
        f"year(`{column}`) * 10000L + month(`{column}`) * 100 + day(`{column}`)"
    )


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return months since year 0, so subtracting two indexes counts calendar months."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def utc_now() -> Column:
    """Return the query start time in UTC as a TIMESTAMP_NTZ, identical for all rows in a write."""
    return convert_timezone(None, lit("UTC"), localtimestamp())
