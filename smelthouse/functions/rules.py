"""Business rules shared by the cleaning transformations and data quality checks."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    nullif,
    replace,
    rint,
    substr,
    substring,
    translate,
    try_divide,
    when,
)

from smelthouse.functions.text import normalize_code, decode, trim_spaces, remove_prefix

UNKNOWN = "n/a"

# Mappings from CRM and ERP codes to standardized values.
MARITAL_STATUSES = {"S": "Single", "M": "Married"}
CRM_GENDERS = {"F": "Female", "M": "Male"}
ERP_GENDERS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "S": "Sport", "T": "Touring"}
COUNTRIES = {
    "DE": "Germany",
    "US": "United States",
    "USA": "United States",
    "": UNKNOWN,
}
TRUE_VALUES = ("YES", "Y", "TRUE", "T", "1")
FALSE_VALUES = ("NO", "N", "FALSE", "F", "0")

# Prefix that the ERP adds to some customer numbers.
DEMOGRAPHICS_PREFIX = "NAS"

# A product key consists of a category ID of this length, one separator and the product number.
CATEGORY_LENGTH = 5


def map_code_to_label(column: str, mapping: dict[str, str]) -> Column:
    """Map a code to its label, ignoring case and padding. Unknown codes and null map to ``n/a``."""
    return decode(normalize_code(column), mapping, UNKNOWN)


def parse_boolean(column: str) -> Column:
    """Parse a boolean flag, ignoring case and padding. Unrecognized values become null."""
    normalized = normalize_code(column)
    return when(normalized.isin(*TRUE_VALUES), True).when(
        normalized.isin(*FALSE_VALUES), False
    )


def country_name(column: str) -> Column:
    """Map a country code to its name. Unmapped strings pass through, including any padding."""
    return decode(trim_spaces(column), COUNTRIES, coalesce(column, lit(UNKNOWN)))


def resolve_gender(crm_gender: str, erp_gender: str) -> Column:
    """Return the gender from the CRM (the system of record), falling back to the ERP if unknown."""
    return coalesce(nullif(col(crm_gender), lit(UNKNOWN)), erp_gender, lit(UNKNOWN))


def category_id(product_key: str) -> Column:
    """Extract the category ID from a CRM product key and convert it to the ERP format."""
    return translate(substring(product_key, 1, CATEGORY_LENGTH), "-", "_")


def product_number(product_key: str) -> Column:
    """Extract the product number, the join key for order lines, from a CRM product key."""
    return substr(product_key, lit(CATEGORY_LENGTH + 2))


def demographics_customer_number(column: str) -> Column:
    """Extract the CRM customer number from an ERP demographics ID."""
    return remove_prefix(col(column), DEMOGRAPHICS_PREFIX)


def location_customer_number(column: str) -> Column:
    """Extract the CRM customer number from an ERP location ID."""
    return replace(column, lit("-"))


def repaired_amount() -> Column:
    """Return quantity times absolute price. If either is null, use the sales amount if positive."""
    return expr(
        "coalesce(sls_quantity * abs(sls_price), IF(sls_sales > 0, sls_sales, NULL))"
    )


def implied_price() -> Column:
    """Return the unrounded sales amount per unit, or null if the quantity is 0."""
    return try_divide("sls_sales", "sls_quantity")


def positive_price_or(fallback: Column) -> Column:
    """Return the line's price if positive, otherwise ``fallback``."""
    price = col("sls_price")
    return when(price > 0, price).otherwise(fallback)


def repaired_price() -> Column:
    """Return the price if positive, otherwise the implied price rounded half-even to an integer."""
    return positive_price_or(rint(implied_price()).cast("bigint"))
