"""Validate sketches against exact counts and model predictions against held-out data."""

import random
from bisect import bisect_left, bisect_right
from datetime import date, timedelta
from statistics import mean, median

import pytest

from cartlake.audits.loads import summarize_run_costs
from cartlake.learning import queries as learning
from cartlake.learning.freight import expected_freight
from cartlake.learning.reviews import predict_low_review_risk
from cartlake.learning.volume import predict_order_volume
from cartlake.models.sql import with_warehouse_ctes
from cartlake.models.warehouse import CUSTOMERS, FACT, ITEMS, ORDERS, PRODUCTS, Derived
from cartlake.quality import queries as quality
from cartlake.quality.checks import InRange, MeanBetween, RowCountBetween
from cartlake.quality.profile import find_hot_keys, propose_bounds
from cartlake.quality.sql import SORTED_CHECKED_VALUES
from cartlake.reports import queries as reports
from cartlake.reports.sql import EXACT_PERIOD_COUNTS
from cartlake.schemas import DEFAULT_CUTOFF
from cartlake.session import create_local_dataframe
from tests.shop import make_bronze, make_item, make_order, make_review
from tests.support import get_data_folder, connect_duckdb, values

LATER_ORDER_FIELDS = {"order_date": date(2018, 8, 1)}


def run_duckdb_query(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def test_merged_sketches_approximate_order_and_customer_counts(spark, odd_sample):
    approx_counts = values(reports.approx_customer_counts(spark, odd_sample))
    exact_counts = sorted(run_duckdb_query(odd_sample, EXACT_PERIOD_COUNTS))
    for estimate, exact in zip(approx_counts, exact_counts, strict=True):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=3)


def test_approx_quantiles_are_within_rank_tolerance(spark, odd_sample):
    sorted_values = dict(run_duckdb_query(odd_sample, SORTED_CHECKED_VALUES))
    quantiles = quality.approx_value_quantiles(spark, odd_sample).collect()
    assert len(quantiles) == 16
    for column, permille, count, value in quantiles:
        min_rank = bisect_left(sorted_values[column], value) + 1
        max_rank = bisect_right(sorted_values[column], value)
        tolerance = count / 2000 + 1
        assert count == len(sorted_values[column]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * permille / 1000 <= max_rank + tolerance


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 90 = 1 THEN '' ELSE string(id) END AS key"
    df = (
        spark.range(180_000)
        .selectExpr(key_expr)
        .union(spark.range(9_000).selectExpr("NULL"))
    )
    hot_keys = values(find_hot_keys(df, "key"))
    assert [(key, total) for key, _, total in hot_keys] == [
        ("", 180_000),
        ("hot", 180_000),
    ]
    assert [count for _, count, _ in hot_keys] == pytest.approx(
        [2_000, 60_000], abs=900
    )
    assert find_hot_keys(df.filter("key = 'absent'"), "key").collect() == []


def test_finds_all_hot_seller_keys_in_sample(spark, odd_sample):
    sql = "SELECT seller_id, count(*) FROM bronze_order_items WHERE seller_id NOT NULL GROUP BY 1"
    counts = dict(run_duckdb_query(odd_sample, sql))
    total = sum(counts.values())
    sellers_df = quality.approx_hot_keys(spark, odd_sample).filter(
        "column_name = 'seller_id'"
    )
    required_keys, allowed_keys = (
        {k for k, n in counts.items() if n > threshold * total}
        for threshold in (0.01, 0.005)
    )
    assert (
        required_keys
        and required_keys <= set(values(sellers_df, "key_value")) <= allowed_keys
    )


def test_proposed_bounds_cover_typical_values_and_exclude_outlier(spark):
    items = [make_item(line=str(n), price=str(100 + n % 51)) for n in range(999)]
    tables = Derived(
        spark, make_bronze(spark, order_items=[*items, make_item("o2", price="9e6")])
    )
    checks = [
        InRange(ITEMS, "price"),
        InRange(PRODUCTS, "product_weight_g"),
        MeanBetween(ITEMS, "freight_value", low=0, high=0),
        RowCountBetween(ITEMS, low=0, high=0),
    ]
    bounds = [(p.proposed.low, p.proposed.high) for p in propose_bounds(tables, checks)]
    assert bounds == [(50, 200), (1.7, 2.3), (800, 1200)]


def test_sample_is_within_proposed_bounds(spark, odd_sample):
    proposals = quality.propose_check_bounds(spark, odd_sample).collect()
    assert len(proposals) == 12
    for row in proposals:
        assert (
            row.proposed_low
            <= row.measured_low
            <= row.measured_high
            <= row.proposed_high
        )


def test_run_costs_compare_incremental_runs_with_full_run(spark):
    runs = [
        ("full", 1000, 10.0, True),
        *(("incremental", 10, s, s < 9) for s in (1.0, 2.0, 9.0)),
    ]
    schema = "run_type STRING, rows_written BIGINT, duration_seconds DOUBLE, succeeded BOOLEAN"
    costs_df = summarize_run_costs(
        create_local_dataframe(spark, runs, schema).selectExpr("*", "'build' AS job")
    )
    shares = values(
        costs_df,
        "run_type",
        "failed_runs",
        "share_of_full_rows",
        "share_of_full_seconds",
    )
    assert shares == [("full", 0, 1, 1), ("incremental", 1, 0.01, 0.2)]


class TestFreight:
    @staticmethod
    def expectations(spark, items: list[dict]) -> list[float]:
        tables = Derived(
            spark, make_bronze(spark, orders=[make_order()], order_items=items)
        )
        inputs = map(tables.read, (FACT, PRODUCTS, "silver_sellers", CUSTOMERS))
        return values(expected_freight(*inputs, DEFAULT_CUTOFF), "expected_freight")

    def test_outperforms_median_baseline_on_holdout(self, spark):
        data_dir = get_data_folder("sf0.01")
        sql = "SELECT median(freight_value) FROM fct_order_items WHERE order_date <= '2018-06-30'"
        ((baseline,),) = run_duckdb_query(data_dir, with_warehouse_ctes(sql))
        predictions = learning.expected_freight_model(spark, data_dir).collect()
        median_abs_error = median(
            abs(row.freight_value - row.expected_freight) for row in predictions
        )
        assert median_abs_error <= 0.7 * median(
            abs(row.freight_value - baseline) for row in predictions
        )

    def test_is_unaffected_by_outliers_holdout_rows_and_missing_features(self, spark):
        items = [
            make_item(line=str(n), price=str(n), freight=str(5 + n / 10))
            for n in range(1000)
        ]
        items.append(make_item(line="1000", freight="9e9"))
        items.append(
            make_item(line="1001", price="300", freight="1", **LATER_ORDER_FIELDS)
        )
        assert self.expectations(spark, items) == pytest.approx([35], abs=0.5)

    def test_predicts_zero_without_training_data(self, spark):
        assert self.expectations(
            spark,
            [make_item(**LATER_ORDER_FIELDS), make_item(line="2", order_date=None)],
        ) == [0]


class TestVolume:

    @pytest.mark.parametrize("history_days", [0, 1, 70])
    def test_forecast_matches_constant_historical_volume(self, spark, history_days):
        days = [
            (DEFAULT_CUTOFF + timedelta(days=n + 1),) for n in range(-history_days, 1)
        ]
        orders_df = create_local_dataframe(
            spark, [*days[:-1] * 4, *days[-1:] * 99, (None,)], "order_date DATE"
        )
        manifest_df = create_local_dataframe(spark, days, "batch_date DATE")
        (forecast,) = predict_order_volume(
            orders_df, manifest_df, DEFAULT_CUTOFF
        ).collect()
        assert forecast.order_count == 99
        assert forecast.expected_orders == pytest.approx(
            4 if history_days else 0, abs=0.01
        )


class TestReviewRisk:
    @staticmethod
    def risks(spark, **rows) -> dict[str, float]:
        tables = Derived(spark, make_bronze(spark, **rows))
        inputs = map(tables.read, (ORDERS, "silver_order_reviews"))
        return dict(
            values(predict_low_review_risk(*inputs, DEFAULT_CUTOFF), "order_id", "risk")
        )

    def test_meets_minimum_auc_on_holdout(self, spark):
        predictions = learning.low_review_risk_model(
            spark, get_data_folder("sf0.01")
        ).collect()
        negatives, positives = (
            [row.risk for row in predictions if row.is_low == label] for label in (0, 1)
        )
        assert (
            mean(
                (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
            )
            >= 0.65
        )

    def test_learns_from_order_status_alone(self, spark):
        statuses = random.Random(3).choices(["canceled", "shipped", None], k=60)
        orders = [
            make_order(f"o{n}", status=status) for n, status in enumerate(statuses)
        ]
        orders += [
            make_order(status, status=status, **LATER_ORDER_FIELDS)
            for status in ("canceled", "shipped")
        ]
        scores = {
            o["order_id"]: "1" if o["order_status"] == "canceled" else "5"
            for o in orders
        }
        reviews = [
            make_review(order_id, order_id, score) for order_id, score in scores.items()
        ]
        risks = self.risks(spark, orders=orders, order_reviews=reviews)
        assert 0 <= risks["shipped"] < 0.2 and 0.8 < risks["canceled"] <= 1

    def test_single_class_training_data_predicts_that_class(self, spark):
        orders = [make_order(), make_order("o2", **LATER_ORDER_FIELDS)]
        reviews = [make_review(), make_review("r2", "o2", "1")]
        assert self.risks(spark, orders=orders, order_reviews=reviews) == {"o2": 0}
