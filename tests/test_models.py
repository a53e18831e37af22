"""Tests that each model outperforms a simple baseline on held-out data."""

from collections import Counter
from datetime import date, timedelta
from functools import partial
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from smelthouse import plain_sql, schemas
from smelthouse.models import jobs, recommendations
from smelthouse.models.demand import forecast_demand
from smelthouse.models.jobs import DEFAULT_CUTOFF
from smelthouse.models.recommendations import (
    TYPICAL_PURCHASES,
    rank_recommendations,
    recommend_products,
)
from smelthouse.models.repeat_purchase import predict_repeat_purchase
from smelthouse.models.segments import segment_customers
from smelthouse.plans.layers import build_cleaned_layer
from smelthouse.plans.star import LiveStar
from tests.shop import SHOP_TABLES
from tests.support import (
    assert_same_rows,
    create_df,
    run_sql,
    sample_folder,
    write_data_folder,
)

CUTOFF = pd.Timestamp("2024-07-01")
YEAR_END = pd.Timestamp("2024-12-31")
PURCHASES_SCHEMA = "sls_cust_id long, sls_prd_key string, sls_order_dt date"


def run_reference_query(folder: str, query_name: str) -> pd.DataFrame:
    return run_sql(folder, plain_sql.build_statement(query_name)).to_pandas(
        date_as_object=False
    )


def collect_by_customer(df: DataFrame) -> pd.DataFrame:
    return df.toPandas().set_index("customer_id").sort_index()


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.fixture(scope="module")
def folder() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="module")
def sales(folder) -> pd.DataFrame:
    return run_reference_query(folder, "silver_crm_sales_details").dropna(
        subset=["sls_cust_id", "sls_order_dt"]
    )


@pytest.fixture(scope="module")
def star_lines(folder) -> pd.DataFrame:
    return run_reference_query(folder, "star_lines")


def test_category_imputation_halves_majority_class_error(spark, folder):
    products = jobs.product_category_imputation(spark, folder).toPandas()
    assert sorted(products.product_key) == sorted(
        run_reference_query(folder, "gold_dim_products").product_key
    )
    expected_split = np.where(products.product_key % 5 == 0, "holdout", "train")
    assert (
        products.role == np.where(products.category.isna(), "unlabeled", expected_split)
    ).all()
    train, holdout = (products[products.role == role] for role in ("train", "holdout"))
    assert products.predicted_category.isin(train.category).all()
    error_rate = (holdout.predicted_category != holdout.category).mean()
    assert error_rate <= (holdout.category != train.category.mode()[0]).mean() / 2


def test_segments_have_low_within_cluster_variance(spark, folder, sales):
    segments = collect_by_customer(jobs.customer_segments(spark, folder))
    run_date = pd.Timestamp("2025-04-01")
    by_customer = sales[sales.sls_order_dt <= run_date].groupby("sls_cust_id")
    recency = (run_date - by_customer.sls_order_dt.max()).dt.days
    rfm = np.column_stack(
        [recency, by_customer.sls_ord_num.nunique(), by_customer.sls_sales.sum()]
    )
    assert (segments.drop(columns="segment").to_numpy() == rfm).all()

    log_rfm = np.log1p(rfm.clip(min=0))
    features = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    assert set(segments.segment) == set(range(5))
    centroids = np.array(
        [features[segments.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments.segment).mean() >= 0.95
    assert ((features - centroids[segments.segment]) ** 2).sum() <= 0.4 * (
        features**2
    ).sum()


def test_identical_customers_share_a_segment(spark):
    schema = "sls_cust_id long, sls_ord_num string, sls_order_dt date, sls_sales long"
    sales_df = create_df(
        spark, [(n, None, date(2024, 1, 1), -3) for n in range(7)], schema
    )
    segments_df = segment_customers(sales_df, date(2024, 1, 11))
    assert_same_rows(segments_df, [(n, 10, 0, -3, 0) for n in range(7)])


def test_repeat_purchase_model_matches_recency_auc_and_is_calibrated(
    spark, folder, sales
):
    customers = collect_by_customer(jobs.repeat_purchase_model(spark, folder))
    last_orders = (
        sales[sales.sls_order_dt < CUTOFF].groupby("sls_cust_id").sls_order_dt.max()
    )
    returning_ids = sales[sales.sls_order_dt.between(CUTOFF, YEAR_END)].sls_cust_id
    assert list(customers.last_order) == list(last_orders.dt.date)
    assert (customers.bought_again == customers.index.isin(returning_ids)).all()

    recency_auc = area_under_curve(
        pd.to_datetime(customers.last_order), customers.bought_again
    )
    assert (
        area_under_curve(customers.probability, customers.bought_again)
        >= recency_auc - 0.02
    )
    assert customers.probability.mean() == pytest.approx(
        customers.bought_again.mean(), abs=0.1
    )

    sales_df = build_cleaned_layer(spark, folder)[schemas.SALES]
    history_df = sales_df.where(col("sls_order_dt") < DEFAULT_CUTOFF)
    history_only_scores = collect_by_customer(
        predict_repeat_purchase(history_df, DEFAULT_CUTOFF)
    )
    assert list(history_only_scores.probability) == pytest.approx(
        list(customers.probability), abs=1e-9
    )


def test_late_shipment_model_beats_lead_time_baseline(spark, folder, star_lines):
    predictions = jobs.late_shipment_model(spark, folder).toPandas()
    dated_lines = star_lines.dropna(subset=["order_date", "shipping_date", "due_date"])
    holdout = dated_lines[dated_lines.order_date.between(CUTOFF, YEAR_END)]
    assert len(predictions) == len(holdout)
    assert predictions.is_late.sum() == (holdout.shipping_date > holdout.due_date).sum()
    baseline_scores = pd.to_datetime(predictions.order_date) - pd.to_datetime(
        predictions.due_date
    )
    baseline_auc = area_under_curve(baseline_scores, predictions.is_late)
    assert area_under_curve(predictions.probability, predictions.is_late) > baseline_auc


def test_forecast_beats_prior_year_average(spark, folder, star_lines):
    forecast = jobs.category_demand_forecast(spark, folder).toPandas()
    lines = star_lines.dropna(subset=["category"])
    prior_year = lines[lines.order_date.between("2023-07-01", "2024-06-30")]
    holdout = lines[lines.order_date.between(CUTOFF, YEAR_END)]
    assert forecast.actual_units.sum() == holdout.quantity.sum()
    assert forecast.baseline_units.sum() == pytest.approx(prior_year.quantity.sum() / 2)
    predictions = forecast[["forecast_units", "baseline_units"]]
    errors = predictions.sub(forecast.actual_units, axis=0).abs().sum()
    assert errors.forecast_units < errors.baseline_units / 2


def test_forecast_extrapolates_seasonality_and_trend_without_leakage(spark, tmp_path):
    units_by_date = {
        20210715: 10,
        20211215: 30,
        20220715: 20,
        20221215: 60,
        20230715: 30,
        20231215: 90,
    }
    units_by_date[20240815] = 999
    lines = [
        ("O", "P1", 1, day, 0, 0, 1, units, 1) for day, units in units_by_date.items()
    ]
    tables = {
        schemas.SALES: lines,
        schemas.PRODUCTS: [(1, "AB-CD-P1", "Tent", 1, "M", date(2020, 1, 1), None)],
        schemas.CATEGORIES: [("AB_CD", "Camp", None, None)],
    }
    forecast_df = jobs.category_demand_forecast(
        spark, write_data_folder(tmp_path, tables)
    )
    expected = {
        7: (0, 40),
        8: (999, 0),
        9: (0, 0),
        10: (0, 0),
        11: (0, 0),
        12: (0, 120),
    }
    assert_same_rows(
        forecast_df,
        [
            ("Camp", date(2024, month, 1), actual_units, 10, forecast_units)
            for month, (actual_units, forecast_units) in expected.items()
        ],
    )


def test_forecast_uses_full_history_but_ignores_outlier_years(spark, tmp_path):
    def run_forecast(history_start, overrides):
        units_by_date = {
            year * 10000 + month * 100 + 1: 10
            for year in years
            for month in range(1, 13)
        }
        lines = [
            ("O", "P1", 1, day, 0, 0, 1, units, 1)
            for day, units in (units_by_date | overrides).items()
        ]
        star = LiveStar.of_folder(
            spark, write_data_folder(tmp_path, SHOP_TABLES | {schemas.SALES: lines})
        )
        forecast_rows = forecast_demand(star, history_start, DEFAULT_CUTOFF).collect()
        return [row.forecast_units for row in forecast_rows]

    years = range(2021, 2025)
    assert run_forecast(None, {18991231: 5000}) == pytest.approx([10] * 6)
    assert max(run_forecast(date(2021, 1, 1), {20210301: 50})) < 9.9


def test_late_shipment_probability_decreases_with_lead_time(spark, tmp_path):
    def make_order_line(order_date, lead_days):
        dates = (order_date + timedelta(offset) for offset in (0, 10, lead_days))
        return ("O", "P1", 5, *(int(f"{day:%Y%m%d}") for day in dates), 1, 1, 1)

    train_rows = [make_order_line(date(2023, 8, 1), days) for days in range(1, 30)] * 10
    holdout_rows = [
        make_order_line(date(2024, 8, 1), days) for days in (-400, 0, 1, 60, 61, 9000)
    ]
    folder = write_data_folder(
        tmp_path, SHOP_TABLES | {schemas.SALES: train_rows + holdout_rows}
    )
    predictions = jobs.late_shipment_model(spark, folder).orderBy("due_date").toPandas()
    assert (
        predictions.probability.is_monotonic_decreasing
        and predictions.probability.is_unique
    )


def test_recommendations_beat_popularity_baseline(spark, folder, sales):
    recs_by_customer = (
        jobs.product_recommendations(spark, folder).toPandas().groupby("customer_id")
    )
    sales = sales.dropna(subset=["sls_prd_key"])
    history = sales[sales.sls_order_dt < CUTOFF]
    purchased = history.groupby("sls_cust_id").sls_prd_key.agg(set)
    holdout = sales[sales.sls_order_dt.between(CUTOFF, YEAR_END)]
    holdout_purchases = holdout.groupby("sls_cust_id").sls_prd_key.agg(set)
    buyer_counts = history.groupby("sls_prd_key").sls_cust_id.nunique()
    best_sellers = sorted(
        buyer_counts.index, key=lambda product: (-buyer_counts[product], product)
    )

    recommended = recs_by_customer.product_number.agg(set)
    assert list(recommended.index) == list(purchased.index)
    assert recs_by_customer.position.agg(sorted).map([1, 2, 3, 4, 5].__eq__).all()
    hits = baseline_hits = 0
    for customer, products in purchased.items():
        assert len(recommended[customer] - products) == 5
        baseline = [product for product in best_sellers if product not in products][:5]
        hits += not recommended[customer].isdisjoint(
            holdout_purchases.get(customer, ())
        )
        baseline_hits += not set(baseline).isdisjoint(
            holdout_purchases.get(customer, ())
        )
    assert hits > baseline_hits


def test_recommends_remaining_products_when_few_are_unpurchased(spark):
    day = DEFAULT_CUTOFF - timedelta(days=1)
    unpurchased = {1: [], 2: [99], 3: [70, 71, 72, 90, 91], 4: [3, 64, 80]}
    rows = [
        (c, f"P{n:02}", day)
        for c in unpurchased
        for n in range(100)
        if n not in unpurchased[c]
    ]
    rows += [
        (1, "later", DEFAULT_CUTOFF),
        (None, "nobody's", day),
        (7, None, day),
        *rows[:9],
    ]
    recs_df = recommend_products(
        create_df(spark, rows, PURCHASES_SCHEMA), DEFAULT_CUTOFF
    )
    expected = [(c, f"P{n:02}") for c in unpurchased for n in unpurchased[c]]
    assert_same_rows(recs_df.drop("position"), expected)


@pytest.mark.parametrize("block_places", [3, 1024])
def test_recommendations_match_brute_force_ranking(
    shuffling_spark, monkeypatch, block_places
):
    monkeypatch.setattr(recommendations, "BLOCK_PLACES", block_places)
    rng = Random(1)
    group_by_product = {
        f"P{n:02}": rng.choice([0, 0, 0, *range(1, 9)]) for n in range(60)
    }
    sizes = [60, 58, 40, *rng.choices([1, 2, 3, 9], k=40)]
    purchased = {
        c: set(rng.sample(sorted(group_by_product), size))
        for c, size in enumerate(sizes)
    }
    purchases = [(c, product) for c in purchased for product in purchased[c]]
    buyer_counts = Counter(product for _, product in purchases)
    group_totals = Counter(group_by_product[product] for _, product in purchases)

    def ranking_key(customer, product):
        group = group_by_product[product]
        purchased_in_group = sum(
            group_by_product[other] == group for other in purchased[customer]
        )
        affinity = purchased_in_group / group_totals[group] + TYPICAL_PURCHASES / len(
            purchases
        )
        return -buyer_counts[product] * affinity, -buyer_counts[product], product

    ranked = {
        c: sorted(group_by_product.keys() - purchased[c], key=partial(ranking_key, c))
        for c in purchased
    }
    catalog = [
        (product, buyer_counts[product], group)
        for product, group in group_by_product.items()
    ]
    recs_df = rank_recommendations(
        create_df(
            shuffling_spark, purchases, "customer_id long, product_number string"
        ),
        create_df(
            shuffling_spark, catalog, "product_number string, buyers long, shelf int"
        ),
        places=3,
    )
    assert_same_rows(
        recs_df, [(c, *rec) for c in purchased for rec in enumerate(ranked[c][:3], 1)]
    )


@pytest.mark.parametrize(
    "job, is_valid",
    [
        (jobs.product_category_imputation, "predicted_category IS NOT NULL"),
        (jobs.customer_segments, "segment BETWEEN 0 AND 4"),
        (jobs.repeat_purchase_model, "probability BETWEEN 0 AND 1"),
        (jobs.late_shipment_model, "probability BETWEEN 0 AND 1"),
        (jobs.category_demand_forecast, "forecast_units BETWEEN 0 AND 1e9"),
        (jobs.product_recommendations, "product_number IS NOT NULL"),
    ],
)
def test_edge_case_rows_get_valid_predictions(spark, odd_folder, job, is_valid):
    assert_same_rows(job(spark, odd_folder).selectExpr(is_valid).distinct(), [(True,)])


def test_repeat_purchase_model_runs_in_session_with_observation(spark):
    session = session_with_observation(spark)
    sales_df = session.range(200).selectExpr(
        "id % 70 AS sls_cust_id",
        "date_add(DATE '2022-06-01', int(id) * 4) AS sls_order_dt",
    )
    predictions = predict_repeat_purchase(sales_df, date(2024, 7, 1)).collect()
    assert sorted(row.customer_id for row in predictions) == list(range(70))
    assert len({row.probability for row in predictions}) > 1


def session_with_observation(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    observation = Observation()
    session.range(3).observe(observation, count("*").alias("rows")).collect()
    assert observation.get == {"rows": 3}
    return session


def test_late_shipment_model_runs_in_session_with_observation(spark, tmp_path):
    lines = [
        ("late", "P1", 5, 20240105, 20240109, 20240106, 10, 1, 10),
        ("in time", "P1", 5, 20240105, 20240109, 20240125, 10, 1, 10),
        ("hurried", "P1", 5, 20240805, 20240809, 20240806, 10, 1, 10),
        ("relaxed", "P1", 5, 20240805, 20240809, 20240825, 10, 1, 10),
    ]
    folder = write_data_folder(tmp_path, SHOP_TABLES | {schemas.SALES: lines})
    predictions_df = jobs.late_shipment_model(session_with_observation(spark), folder)
    probability_by_order = dict(
        predictions_df.select("order_number", "probability").collect()
    )
    assert probability_by_order["hurried"] > 0.5 > probability_by_order["relaxed"]
