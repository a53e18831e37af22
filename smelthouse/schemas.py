"""Schemas for every table that the warehouse reads or stores."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
TEXT = StringType()
DATE = DateType()
FLAG = BooleanType()

# Audit columns record how a row was loaded. Their timestamps are in UTC.
AUDIT_PREFIX = "dwh_"
LOAD_DATE = "dwh_load_date"
CREATE_DATE = "dwh_create_date"

CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
SALES = "crm_sales_details"
DEMOGRAPHICS = "erp_cust_az12"
LOCATIONS = "erp_loc_a101"
CATEGORIES = "erp_px_cat_g1v2"

CUSTOMER_DELIVERIES = "crm_cust_delta"
PRODUCT_DELIVERIES = "crm_prd_delta"
SALES_DELIVERIES = "crm_sales_delta"
LANDING_LINES = "landing_lines"
ERASURE_REQUESTS = "erasure_requests"

DIM_CUSTOMERS = "dim_customers"
DIM_PRODUCTS = "dim_products"
FACT_SALES = "fact_sales"


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _build_commented_schema(**columns: tuple[DataType, str]) -> StructType:
    return StructType(
        [
            StructField(name, data_type, metadata={"comment": description})
            for name, (data_type, description) in columns.items()
        ]
    )


def _override_column_types(schema: StructType, **changes: DataType) -> StructType:
    return _build_schema(**({field.name: field.dataType for field in schema} | changes))


SOURCES = {
    CUSTOMERS: _build_schema(
        cst_id=BIGINT,
        cst_key=TEXT,
        cst_firstname=TEXT,
        cst_lastname=TEXT,
        cst_marital_status=TEXT,
        cst_gndr=TEXT,
        cst_create_date=DATE,
    ),
    PRODUCTS: _build_schema(
        prd_id=BIGINT,
        prd_key=TEXT,
        prd_nm=TEXT,
        prd_cost=BIGINT,
        prd_line=TEXT,
        prd_start_dt=DATE,
        prd_end_dt=DATE,
    ),
    SALES: _build_schema(
        sls_ord_num=TEXT,
        sls_prd_key=TEXT,
        sls_cust_id=BIGINT,
        sls_order_dt=BIGINT,
        sls_ship_dt=BIGINT,
        sls_due_dt=BIGINT,
        sls_sales=BIGINT,
        sls_quantity=BIGINT,
        sls_price=BIGINT,
    ),
    DEMOGRAPHICS: _build_schema(cid=TEXT, bdate=DATE, gen=TEXT),
    LOCATIONS: _build_schema(cid=TEXT, cntry=TEXT),
    CATEGORIES: _build_schema(id=TEXT, cat=TEXT, subcat=TEXT, maintenance=TEXT),
}

SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
MONEY_COLUMNS = ("prd_cost", "sls_sales", "sls_price")

DELIVERIES = {
    CUSTOMER_DELIVERIES: _override_column_types(
        SOURCES[CUSTOMERS], dwh_load_date=TimestampNTZType()
    ),
    PRODUCT_DELIVERIES: _override_column_types(
        SOURCES[PRODUCTS], dwh_load_date=TimestampNTZType()
    ),
    SALES_DELIVERIES: _override_column_types(
        SOURCES[SALES], dwh_load_date=TimestampNTZType()
    ),
    LANDING_LINES: _build_schema(file_path=TEXT, line_no=BIGINT, line_text=TEXT),
    ERASURE_REQUESTS: _build_schema(
        request_id=BIGINT, cst_id=BIGINT, request_date=DATE
    ),
}

SILVER = {
    CUSTOMERS: SOURCES[CUSTOMERS],
    PRODUCTS: _build_schema(
        prd_id=BIGINT,
        cat_id=TEXT,
        prd_key=TEXT,
        prd_nm=TEXT,
        prd_cost=BIGINT,
        prd_line=TEXT,
        prd_start_dt=DATE,
        prd_end_dt=DATE,
    ),
    SALES: _override_column_types(SOURCES[SALES], **dict.fromkeys(SALES_DATES, DATE)),
    DEMOGRAPHICS: SOURCES[DEMOGRAPHICS],
    LOCATIONS: SOURCES[LOCATIONS],
    CATEGORIES: _override_column_types(SOURCES[CATEGORIES], maintenance=FLAG),
}

# Analysts query the gold layer, so its columns have comments that appear in DESCRIBE output.
GOLD = {
    DIM_CUSTOMERS: _build_commented_schema(
        customer_key=(BIGINT, "Surrogate key; a full load assigns it anew"),
        customer_id=(
            BIGINT,
            "The CRM's id; repeats if the ERP lists the customer twice",
        ),
        customer_number=(TEXT, "The number that links CRM and ERP"),
        first_name=(TEXT, "From the latest CRM record, trimmed"),
        last_name=(TEXT, "From the latest CRM record, trimmed"),
        country=(
            TEXT,
            "From the ERP; n/a if blank there, null if the ERP lacks the customer",
        ),
        marital_status=(TEXT, "Single, Married or n/a"),
        gender=(
            TEXT,
            "Female, Male or n/a; the ERP only fills in what the CRM doesn't know",
        ),
        birth_date=(DATE, "From the ERP; null if unknown or in the future"),
        create_date=(DATE, "The day of the latest CRM record"),
    ),
    DIM_PRODUCTS: _build_commented_schema(
        product_key=(BIGINT, "Surrogate key; a full load assigns it anew"),
        product_id=(BIGINT, "The CRM's id of the current version"),
        product_number=(TEXT, "The number by which order lines name the product"),
        product_name=(TEXT, "As the CRM has it"),
        category_id=(TEXT, "The start of the CRM's product key, spelled as in the ERP"),
        category=(TEXT, "From the ERP; null if it doesn't list the category id"),
        subcategory=(TEXT, "From the ERP; null if it doesn't list the category id"),
        maintenance=(FLAG, "Whether products of the subcategory need servicing"),
        product_cost=(BIGINT, "Unit cost of the current version; 0 if unknown"),
        product_line=(TEXT, "Mountain, Road, Sport, Touring or n/a"),
        start_date=(DATE, "The first day of the current version"),
    ),
    FACT_SALES: _build_commented_schema(
        order_number=(TEXT, "Shared by all lines of an order"),
        product_key=(
            BIGINT,
            "Refers to dim_products; null if no current product matches",
        ),
        customer_key=(
            BIGINT,
            "Refers to dim_customers; null if the CRM lacks the customer",
        ),
        order_date=(DATE, "Null if the CRM sent no valid date"),
        shipping_date=(DATE, "Null if not yet shipped or not valid"),
        due_date=(DATE, "Null if the CRM sent no valid date"),
        sales_amount=(
            BIGINT,
            "Quantity times absolute price, or else the positive amount sent",
        ),
        quantity=(BIGINT, "Units ordered, as sent"),
        price=(
            BIGINT,
            "Unit price; the amount sent per unit where no positive price came",
        ),
    ),
}

# The stored fact table adds the audit columns that later merges need. Early-arriving facts go in
# the null month partition, so late-arriving customers never force a rewrite of monthly partitions.
_FACT_AUDIT = _build_commented_schema(
    dwh_customer_id=(BIGINT, "The customer that the order line names"),
    dwh_product_number=(TEXT, "The product that the order line names"),
    dwh_load_day=(
        DATE,
        "When a later delivery brought the line; null for the full extract",
    ),
    dwh_came_early=(
        FLAG,
        "Whether the line named an unknown customer when this row was built",
    ),
    dwh_month_folder=(
        DATE,
        "The order month; null without a date or if the row came early",
    ),
)
STORED_GOLD = GOLD | {FACT_SALES: StructType([*GOLD[FACT_SALES], *_FACT_AUDIT])}
