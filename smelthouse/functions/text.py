"""String functions for trimming, case conversion and code mapping."""

import string
import unicodedata
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, substr, translate, when

# Unicode space separators (category Zs). Excludes tabs and line breaks.
SPACE_SEPARATORS = "".join(
    character
    for character in map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1))
    if unicodedata.category(character) == "Zs"
)

# The only non-ASCII letters that uppercase to a single ASCII letter.
_NON_ASCII_LOWERCASE = "\N{LATIN SMALL LETTER DOTLESS I}\N{LATIN SMALL LETTER LONG S}"


def trim_spaces(text: Column | str) -> Column:
    """Trim leading and trailing space separators, including no-break and ideographic spaces."""
    return btrim(text, lit(SPACE_SEPARATORS))


def is_padded(text: Column) -> Column:
    """Return whether text starts or ends with a space separator, or null for null input."""
    return text != trim_spaces(text)


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_code(text: Column | str) -> Column:
    """Trim text and uppercase the letters that can match an ASCII code, regardless of locale."""
    lowercase_letters = string.ascii_lowercase + _NON_ASCII_LOWERCASE
    return translate(trim_spaces(text), lowercase_letters, lowercase_letters.upper())


def decode(
    code: Column, mapping: Mapping[str, object], default: object = None
) -> Column:
    """Map a code to its value, returning ``default`` for null or unmapped codes."""
    (first_code, first_value), *remaining = mapping.items()
    decoded = when(code == first_code, first_value)
    for other_code, value in remaining:
        decoded = decoded.when(code == other_code, value)
    return decoded.otherwise(default)


def remove_prefix(text: Column, prefix: str) -> Column:
    """Remove one leading ``prefix`` (case-sensitive)."""
    return when(text.startswith(prefix), substr(text, lit(len(prefix) + 1))).otherwise(
        text
    )


def to_sql_literal(value: str) -> str:
    """Quote and escape a string as a Spark SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
