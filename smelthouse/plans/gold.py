"""Gold layer: customer and product dimensions with dense surrogate keys, and the sales fact.

Nothing is deduplicated here. An id that appears twice in the ERP produces two dimension rows and
doubles that customer's order lines; the fan-out check reports these cases.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from smelthouse import schemas
from smelthouse.functions.dates import month_index, month_start
from smelthouse.functions.rules import resolve_gender
from smelthouse.operators.frames import conform_to_schema
from smelthouse.operators.grouped_lookup import lookup_partitioned_by_group
from smelthouse.operators.joins import fits_broadcast, lookup
from smelthouse.operators.packed_join import should_use_packed_join
from smelthouse.operators.sequence import with_row_numbers
from smelthouse.operators.sizing import estimate_task_count
from smelthouse.plans.loading import TableLoad, replace_tables
from smelthouse.storage.warehouse import Warehouse

Silver = Mapping[str, DataFrame]

# Soft-delete audit column for dimension rows that no longer exist in silver.
RETIRED = "dwh_retired"

# Audit columns of the stored fact table; see ``schemas.STORED_GOLD``.
NATURAL_KEY_AUDIT_COLUMNS = {
    "sls_cust_id": "dwh_customer_id",
    "sls_prd_key": "dwh_product_number",
}
LOAD_DAY = "dwh_load_day"
EARLY_ARRIVING = "dwh_came_early"
MONTH_PARTITION = "dwh_month_folder"


def customer_rows(silver: Silver, packed: bool = False) -> DataFrame:
    """Enrich CRM customers with birth date, gender and country from the ERP."""
    customers_df = silver[schemas.CUSTOMERS]
    demographics_df = silver[schemas.DEMOGRAPHICS].selectExpr(
        "cid AS cst_key", "bdate", "gen"
    )
    locations_df = silver[schemas.LOCATIONS].selectExpr("cid AS cst_key", "cntry")
    with_demographics_df = lookup(
        customers_df, demographics_df, "cst_key", packed=packed
    )
    enriched_df = lookup(
        with_demographics_df,
        locations_df,
        "cst_key",
        keys_like=customers_df,
        packed=packed,
    )
    return enriched_df.withColumn(
        "gender", resolve_gender("cst_gndr", "gen")
    ).selectExpr(
        "cst_id AS customer_id",
        "cst_key AS customer_number",
        "cst_firstname AS first_name",
        "cst_lastname AS last_name",
        "cntry AS country",
        "cst_marital_status AS marital_status",
        "gender",
        "bdate AS birth_date",
        "cst_create_date AS create_date",
    )


def product_rows(silver: Silver, packed: bool = False) -> DataFrame:
    """Return the current product versions, enriched with their ERP category."""
    current_df = silver[schemas.PRODUCTS].filter(col("prd_end_dt").isNull())
    categories_df = silver[schemas.CATEGORIES].selectExpr(
        "id AS cat_id", "cat", "subcat", "maintenance"
    )
    return lookup(current_df, categories_df, "cat_id", packed=packed).selectExpr(
        "prd_id AS product_id",
        "prd_key AS product_number",
        "prd_nm AS product_name",
        "cat_id AS category_id",
        "cat AS category",
        "subcat AS subcategory",
        "maintenance",
        "prd_cost AS product_cost",
        "prd_line AS product_line",
        "prd_start_dt AS start_date",
    )


@dataclass(frozen=True)
class Dimension:
    """Defines how a dimension is built, assigned surrogate keys and joined to order lines.

    ``line_key`` is the order line column that references ``business_key``. Queries can select
    ``found_flag``, which is true for lines that match a dimension row and null otherwise.
    ``rows`` takes the silver tables and a ``packed`` flag, which is passed to :func:`lookup`.
    """

    table: str
    surrogate_key: str
    business_key: str
    line_key: str
    found_flag: str
    rows: Callable[..., DataFrame]
    numbered_by: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        """The stored column names, starting with the surrogate key."""
        return schemas.GOLD[self.table].fieldNames()

    def build(self, silver: Silver, first_key: int = 1) -> DataFrame:
        """Build the dimension with consecutive surrogate keys starting at ``first_key``."""
        dimension_df = self.rows(silver, packed=True)
        dimension_df = with_row_numbers(
            dimension_df, self.numbered_by, self.surrogate_key, first_key
        )
        return conform_to_schema(dimension_df, schemas.GOLD[self.table])


# ``numbered_by`` has enough columns to break ties, so surrogate keys never depend on input order.
CUSTOMER_DIMENSION = Dimension(
    table=schemas.DIM_CUSTOMERS,
    surrogate_key="customer_key",
    business_key="customer_id",
    line_key="sls_cust_id",
    found_flag="has_customer",
    rows=customer_rows,
    numbered_by=("customer_id", "country", "gender", "birth_date"),
)
PRODUCT_DIMENSION = Dimension(
    table=schemas.DIM_PRODUCTS,
    surrogate_key="product_key",
    business_key="product_number",
    line_key="sls_prd_key",
    found_flag="has_product",
    rows=product_rows,
    numbered_by=(
        "start_date",
        "product_number",
        "product_id",
        "product_name",
        "category_id",
        "category",
        "subcategory",
        "maintenance",
        "product_cost",
        "product_line",
    ),
)
DIMENSIONS = (CUSTOMER_DIMENSION, PRODUCT_DIMENSION)

_ORDER_LINE_RENAMES = {
    "sls_ord_num": "order_number",
    "sls_order_dt": "order_date",
    "sls_ship_dt": "shipping_date",
    "sls_due_dt": "due_date",
    "sls_sales": "sales_amount",
    "sls_quantity": "quantity",
    "sls_price": "price",
}
FACT_COLUMNS = tuple(schemas.GOLD[schemas.FACT_SALES].names)


def to_order_lines(sales_df: DataFrame) -> DataFrame:
    """Rename silver sales columns to match the fact, keeping customer and product business keys."""
    return sales_df.withColumnsRenamed(_ORDER_LINE_RENAMES)


def build_fact(
    sales_df: DataFrame,
    customers_df: DataFrame,
    products_df: DataFrame,
    keep: Collection[str] = (),
) -> DataFrame:
    """Replace each order line's product and customer business keys with surrogate keys.

    Unmatched lines are retained with a null key. ``keep`` lists extra columns to pass through.
    """
    lines_df = fact_df = _prune_line_columns(sales_df, keep)
    for dimension, dimension_df in zip(DIMENSIONS, (customers_df, products_df)):
        fact_df = lookup(
            fact_df,
            _select_key_mapping(dimension, dimension_df),
            dimension.line_key,
            keys_like=lines_df,
        )
    return fact_df.selectExpr(*FACT_COLUMNS, *keep)


def build_fact_with_audit_columns(
    sales_df: DataFrame, customers_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Like :func:`build_fact`, but in the stored schema, with audit columns for later merges."""
    passthrough_cols = [
        name
        for name in (*NATURAL_KEY_AUDIT_COLUMNS, LOAD_DAY)
        if name in sales_df.columns
    ]
    return _to_stored_schema(
        build_fact(sales_df, customers_df, products_df, passthrough_cols)
    )


def build_fact_partitioned_by_month(
    sales_df: DataFrame, customers_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Like :func:`build_fact_with_audit_columns`, but partitioned by month for writing.

    If the customer keys are too large to broadcast, the customer join shares the partitioning
    shuffle. The same applies when there are few customers but enough order lines to need a packed
    shuffle.
    """
    customer_keys_df, product_keys_df = map(
        _select_key_mapping, DIMENSIONS, (customers_df, products_df)
    )
    if fits_broadcast(customer_keys_df) and not _needs_packed_shuffle(sales_df):
        return by_month(
            build_fact_with_audit_columns(sales_df, customers_df, products_df)
        )
    lines_df = _prune_line_columns(sales_df, [LOAD_DAY]).withColumn(
        "month", month_index("order_date")
    )

    def with_customer_key(rows: DataFrame) -> DataFrame:
        return lookup_partitioned_by_group(
            rows, customer_keys_df, CUSTOMER_DIMENSION.line_key, "month", lines_df
        )

    def with_product_key(rows: DataFrame) -> DataFrame:
        return lookup(
            rows,
            product_keys_df,
            PRODUCT_DIMENSION.line_key,
            keys_like=lines_df,
            packed=True,
        )

    if fits_broadcast(product_keys_df):
        return _to_stored_schema(with_product_key(with_customer_key(lines_df)))
    return _to_stored_schema(with_customer_key(with_product_key(lines_df)))


def by_month(fact_df: DataFrame) -> DataFrame:
    """Rebalance by month to avoid small files. Spark splits oversized partitions."""
    return fact_df.hint("rebalance", MONTH_PARTITION)


def _needs_packed_shuffle(sales_df: DataFrame) -> bool:
    """Return whether there are enough order lines to justify a packed shuffle.

    A plain shuffle is faster, and stays small enough as long as all tasks run in a single wave.
    """
    spark = sales_df.sparkSession
    line_count = sales_df.count()
    parallelism = spark.sparkContext.defaultParallelism
    return estimate_task_count(
        spark, line_count
    ) > parallelism and should_use_packed_join(spark, line_count)


def _prune_line_columns(sales_df: DataFrame, keep: Collection[str]) -> DataFrame:
    required_cols = {
        *FACT_COLUMNS,
        *keep,
        *(dimension.line_key for dimension in DIMENSIONS),
    }
    lines_df = to_order_lines(sales_df)
    return lines_df.selectExpr(
        *(name for name in lines_df.columns if name in required_cols)
    )


def _select_key_mapping(dimension: Dimension, rows: DataFrame) -> DataFrame:
    join_key_expr = f"{dimension.business_key} AS {dimension.line_key}"
    return rows.selectExpr(join_key_expr, dimension.surrogate_key)


def _to_stored_schema(rows: DataFrame) -> DataFrame:
    if LOAD_DAY not in rows.columns:
        rows = rows.withColumn(LOAD_DAY, lit(None).cast("date"))
    rows = rows.withColumn(
        EARLY_ARRIVING, isnull("customer_key") & isnotnull("sls_cust_id")
    )
    rows = rows.withColumn(
        MONTH_PARTITION, when(~col(EARLY_ARRIVING), month_start("order_date"))
    )
    return conform_to_schema(
        rows.withColumnsRenamed(NATURAL_KEY_AUDIT_COLUMNS),
        schemas.STORED_GOLD[schemas.FACT_SALES],
    )


def load_dimensions(
    warehouse: Warehouse,
    silver: Silver,
    dimensions: Collection[Dimension] = DIMENSIONS,
    run_id: str | None = None,
) -> list[TableLoad]:
    """Overwrite the given dimensions, reassigning all their surrogate keys."""
    builders = {
        dimension.table: partial(dimension.build, silver) for dimension in dimensions
    }
    return replace_tables(warehouse, "gold", builders, run_id or uuid4().hex)


def with_retired_flag(dimension_df: DataFrame) -> DataFrame:
    """Add the soft-delete flag as false if it is missing, since a full load doesn't write it."""
    return (
        dimension_df
        if RETIRED in dimension_df.columns
        else dimension_df.withColumn(RETIRED, lit(False))
    )


def read_current_dimension(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    """Read a dimension for order line lookups, excluding soft-deleted rows."""
    return with_retired_flag(warehouse.read("gold", dimension.table)).filter(
        ~col(RETIRED)
    )


def read_current_dimensions(warehouse: Warehouse) -> list[DataFrame]:
    """Read the customer and product dimensions using :func:`read_current_dimension`."""
    return [read_current_dimension(warehouse, dimension) for dimension in DIMENSIONS]


def get_dimension_run_id(warehouse: Warehouse) -> str | None:
    """Return the combined id of the runs that assigned the stored dimensions' surrogate keys.

    A fact table built against these dimensions is stored with this run id.
    """
    run_ids = {
        warehouse.table("gold", dimension.table).run_id() for dimension in DIMENSIONS
    }
    return "+".join(sorted(run_ids - {None})) or None


def load_gold(
    warehouse: Warehouse, silver: Silver, run_id: str | None = None
) -> list[TableLoad]:
    """Overwrite both dimensions, then rebuild the fact table using their stored surrogate keys.

    All three tables share a run id, so readers can verify that their keys are consistent.
    """
    return load_dimensions(warehouse, silver, run_id=run_id) + _load_fact(
        warehouse, silver
    )


def load_missing_tables(
    warehouse: Warehouse, silver: Silver, *table_names: str
) -> None:
    """Load any of the named gold tables (all three by default) that don't exist yet."""
    table_names = table_names or schemas.GOLD
    missing = [
        name for name in table_names if not warehouse.table("gold", name).exists()
    ]
    load_dimensions(
        warehouse, silver, [dim for dim in DIMENSIONS if dim.table in missing]
    )
    if schemas.FACT_SALES in missing:
        _load_fact(warehouse, silver)


def _load_fact(warehouse: Warehouse, silver: Silver) -> list[TableLoad]:
    def build() -> DataFrame:
        return build_fact_partitioned_by_month(
            silver[schemas.SALES], *read_current_dimensions(warehouse)
        )

    builders = {schemas.FACT_SALES: build}
    return replace_tables(
        warehouse, "gold", builders, get_dimension_run_id(warehouse), MONTH_PARTITION
    )
