"""Registry of reports and models that run on stored warehouse tables, keyed by job name."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from smelthouse.analytics import (
    baskets,
    cube,
    customers,
    identity,
    orders,
    products,
    sales,
)
from smelthouse.models.categories import impute_categories
from smelthouse.models.demand import forecast_demand
from smelthouse.models.late_shipment import predict_late_shipment
from smelthouse.models.recommendations import recommend_products
from smelthouse.models.repeat_purchase import predict_repeat_purchase
from smelthouse.models.segments import segment_customers
from smelthouse.plans.layers import Layer, read_stored_layer
from smelthouse.plans.star import StoredStar
from smelthouse.quality import discards, linkage, profiling, reconciliation, star_checks
from smelthouse.quality.fingerprints import compute_fingerprints
from smelthouse.schemas import CUSTOMERS, DEMOGRAPHICS, PRODUCTS, SALES
from smelthouse.storage.warehouse import Warehouse


@dataclass(frozen=True)
class ReportContext:
    """The warehouse and ``run_date`` for a report. Only the layers it reads need to exist."""

    warehouse: Warehouse
    run_date: date

    @property
    def bronze(self) -> Layer:
        """The raw tables."""
        return read_stored_layer(self.warehouse, "bronze")

    @property
    def silver(self) -> Layer:
        """The cleaned tables."""
        return read_stored_layer(self.warehouse, "silver")

    @property
    def sales(self) -> DataFrame:
        """The cleaned order lines."""
        return self.silver[SALES]

    @property
    def star(self) -> StoredStar:
        """The gold tables."""
        return StoredStar.of_warehouse(self.warehouse)


REPORTS: dict[str, Callable[[ReportContext], DataFrame]] = {
    # Sales
    "sales_by_country": lambda ctx: sales.by_country(ctx.star),
    "revenue_by_category": lambda ctx: sales.sales_by_category(ctx.star),
    "monthly_sales": lambda ctx: sales.by_month(ctx.star),
    "sales_summary_cube": lambda ctx: cube.build_summary_cube(ctx.star),
    "category_sales_growth": lambda ctx: sales.category_growth(ctx.star),
    "top_products_by_country": lambda ctx: sales.top_products_by_country(ctx.star),
    "sales_by_demographics": lambda ctx: sales.by_demographics(ctx.star),
    # Customers, products and orders
    "customer_value_report": lambda ctx: customers.build_lifetime_value_report(
        ctx.star, ctx.run_date
    ),
    "cohort_retention": lambda ctx: customers.cohort_retention(ctx.sales),
    "approx_active_customers": lambda ctx: customers.active_customers(ctx.sales),
    "customer_identity_groups": lambda ctx: identity.resolve_identities(
        ctx.bronze[CUSTOMERS]
    ),
    "customer_duplicate_candidates": lambda ctx: identity.find_duplicate_candidates(
        ctx.silver[CUSTOMERS], ctx.silver[DEMOGRAPHICS]
    ),
    "product_performance_report": lambda ctx: products.performance_report(ctx.star),
    "sales_as_of_product_version": lambda ctx: products.join_product_versions(
        ctx.sales, ctx.silver[PRODUCTS]
    ),
    "products_bought_together": lambda ctx: baskets.find_product_pairs(ctx.sales),
    "frequent_product_bundles": lambda ctx: baskets.find_frequent_itemsets(ctx.sales),
    "delivery_performance": lambda ctx: orders.delivery_performance(ctx.star),
    "open_order_backlog": lambda ctx: orders.open_backlog(ctx.sales),
    "approx_order_value_quantiles": lambda ctx: orders.order_value_quantiles(ctx.sales),
    # Data quality
    "approx_source_profile": lambda ctx: profiling.profile_columns(ctx.bronze),
    "approx_dominant_sales_keys": lambda ctx: profiling.find_hot_sales_keys(
        ctx.bronze[SALES]
    ),
    "sales_repair_audit": lambda ctx: reconciliation.build_repair_audit_trail(
        ctx.bronze[SALES]
    ),
    "customer_dedup_audit": lambda ctx: discards.find_dropped_customer_records(
        ctx.bronze[CUSTOMERS]
    ),
    "check_unknown_codes": lambda ctx: discards.find_unknown_codes(ctx.bronze),
    "table_fingerprints": lambda ctx: compute_fingerprints(
        bronze=ctx.bronze, silver=ctx.silver, gold=ctx.star.tables()
    ),
    "layer_reconciliation": lambda ctx: reconciliation.monthly_layer_totals(
        ctx.bronze[SALES], ctx.sales, ctx.star
    ),
    "check_price_outliers": lambda ctx: reconciliation.find_price_outliers(ctx.sales),
    "gender_source_conflicts": lambda ctx: reconciliation.count_gender_conflicts(
        ctx.silver
    ),
    "customer_source_coverage": lambda ctx: reconciliation.source_coverage(ctx.silver),
    "check_unmatched_keys": lambda ctx: linkage.find_unmatched_keys(ctx.silver),
    "check_category_coverage": lambda ctx: linkage.category_coverage(ctx.silver),
    "check_order_consistency": lambda ctx: linkage.find_inconsistent_orders(ctx.sales),
    "check_dimension_fanout": lambda ctx: star_checks.dimension_fanout(ctx.silver),
    "check_fact_grain": lambda ctx: star_checks.fact_grain(ctx.star),
    # Models, trained on data from before the run date
    "product_category_imputation": lambda ctx: impute_categories(ctx.star.products),
    "customer_segments": lambda ctx: segment_customers(ctx.sales, ctx.run_date),
    "repeat_purchase_model": lambda ctx: predict_repeat_purchase(
        ctx.sales, ctx.run_date
    ),
    "late_shipment_model": lambda ctx: predict_late_shipment(ctx.star, ctx.run_date),
    "category_demand_forecast": lambda ctx: forecast_demand(
        ctx.star, None, ctx.run_date
    ),
    "product_recommendations": lambda ctx: recommend_products(ctx.sales, ctx.run_date),
}
