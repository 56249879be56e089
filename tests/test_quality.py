from datetime import datetime

from pyspark.sql.functions import col, lit

from cartlake.models.warehouse import FACT, ITEMS, ORDERS, Derived
from cartlake.quality.checks import (
    AcceptedValues,
    DistinctCountAbove,
    Fresh,
    GroupRule,
    InRange,
    MeanBetween,
    NotNull,
    Recent,
    References,
    RowCountBetween,
    Rule,
    SameRowCount,
    Unique,
)
from cartlake.quality.contracts import (
    GOLD_SCHEMAS,
    SchemaDrift,
    table_contracts,
    verify_contracts,
    verify_gold_schemas,
)
from cartlake.quality.drill import PROBE_MARKER, gate_drill_passed, run_gate_drill
from cartlake.quality.offenders import failing_rows
from cartlake.quality.profile import profile_columns
from cartlake.quality.runner import run_checks, exclude_tags
from cartlake.quality.suite import (
    FRESHNESS_TAG,
    GROSS_AMOUNT_RULE,
    VOLUME_TAG,
    build_checks,
)
from cartlake.session import create_local_dataframe
from tests.shop import (
    append_to_bronze,
    make_bronze,
    make_valid_dataset,
    make_review,
    run,
)
from tests.support import values


def make_july_datetime(day: int) -> datetime:
    return datetime(2018, 7, day)


class SampleTables:
    """In-memory order items and orders with a duplicate key, an orphaned item and nulls."""

    def __init__(self, spark):
        items = [
            ("a", "o1", 1.0, make_july_datetime(1)),
            ("a", "o1", 5.0, make_july_datetime(10)),
            ("b", "it's", 9.0, make_july_datetime(20)),
            (None, None, None, None),
        ]
        schema = (
            "order_item_key STRING, order_id STRING, price DOUBLE, seen TIMESTAMP_NTZ"
        )
        self.spark = spark
        self._tables = {
            ITEMS: create_local_dataframe(spark, items, schema),
            ORDERS: create_local_dataframe(
                spark, [("o1",), (None,), (None,)], "order_id STRING"
            ),
            "empty": create_local_dataframe(spark, [], schema),
        }

    def read(self, name, *columns):
        return self._tables[name].select(*(columns or ["*"]))


EXPECTED_CHECK_RESULTS = {
    Unique(ORDERS, "order_id"): True,
    Unique(ITEMS, "order_item_key"): False,
    NotNull("empty", "price"): True,
    NotNull(ITEMS, "price"): False,
    AcceptedValues(ITEMS, "order_id", values=("o1", "it's")): True,
    AcceptedValues(ITEMS, "order_id", values=("o1",)): False,
    References(ORDERS, "order_id", parent=ITEMS): True,
    References(ITEMS, "order_id", parent=ORDERS): False,
    InRange(ITEMS, "price", low=1, high=9): True,
    InRange(ITEMS, "price", high=5, where="order_id = 'o1'"): True,
    InRange(ITEMS, "price", low=2): False,
    MeanBetween(ITEMS, "price", low=5, high=5): True,
    MeanBetween("empty", "price", low=1, high=2): True,
    MeanBetween(ITEMS, "price", low=1, high=4.9): False,
    DistinctCountAbove(ITEMS, "order_id", count=1): True,
    DistinctCountAbove(ORDERS, "order_id", count=1): False,
    Recent(ITEMS, "seen", as_of=make_july_datetime(17), days=7): True,
    Recent(ITEMS, "seen", as_of=make_july_datetime(18), days=7): False,
    Recent(ITEMS, "seen", days=7): False,
    Fresh(ITEMS, "seen", as_of=make_july_datetime(26), days=7): True,
    Fresh(ITEMS, "seen", as_of=make_july_datetime(27), days=7): False,
    Fresh("empty", "seen", as_of=make_july_datetime(1), days=7): False,
    RowCountBetween(ITEMS, low=4, high=4): True,
    RowCountBetween("empty", low=1, high=4): False,
    SameRowCount(ORDERS, other=ITEMS, other_where="price > 0"): True,
    SameRowCount(ORDERS, other=ITEMS): False,
    Rule(ITEMS, condition="price > 0"): True,
    Rule(ITEMS, condition="price < 9", where="order_id = 'o1'"): True,
    Rule(ITEMS, condition="price < 9"): False,
    GroupRule(ITEMS, condition="sum(price) >= 6", group_by=("order_id",)): True,
    GroupRule(ITEMS, condition="sum(price) > 6", group_by=("order_id",)): False,
}


def test_every_check_type_can_pass_and_fail(spark):
    report = run_checks(SampleTables(spark), list(EXPECTED_CHECK_RESULTS))
    assert {
        outcome.check: outcome.passed for outcome in report.outcomes
    } == EXPECTED_CHECK_RESULTS
    assert not any(outcome.error for outcome in report.outcomes)


def test_check_error_does_not_affect_other_checks(spark):
    invalid_check = NotNull(ITEMS, "colour")
    valid_check = InRange(ITEMS, "price", low=0)
    report = run_checks(SampleTables(spark), [invalid_check, valid_check])
    assert report.failed == [invalid_check]
    assert "colour" in report.outcomes[0].error
    assert report.verdict == f"FAILED: 1 of 2 checks: not_null({ITEMS}.colour)"


def test_failing_rows_are_reported_once_per_check(spark):
    checks = [
        Unique(ITEMS, "order_item_key"),
        References(ITEMS, "order_id", parent=ORDERS),
        InRange(ITEMS, "price", high=5),
        NotNull(ITEMS, "price"),
        MeanBetween(ITEMS, "price", low=0, high=1),
    ]
    assert values(
        failing_rows(SampleTables(spark), checks), "check_name", "row_key"
    ) == [
        ("not_null", None),
        ("range", "b"),
        ("relationships", "b"),
        *[("unique", "a")] * 2,
    ]
    assert failing_rows(SampleTables(spark), []).isEmpty()


def test_profile_counts_nulls_and_includes_empty_tables(spark):
    profile_df = profile_columns(
        SampleTables(spark), [InRange(ITEMS, "price"), InRange("empty", "price")]
    )
    assert values(profile_df) == [
        ("empty", "price", 0, 0, 0, None, None, None),
        (ITEMS, "price", 4, 1, 3, 1, 9, 5),
    ]


def test_excluding_freshness_and_volume_tags_removes_three_checks():
    assert (
        len(exclude_tags(build_checks(), {FRESHNESS_TAG, VOLUME_TAG}))
        == len(build_checks()) - 3
    )


def test_gross_amount_rule_detects_omitted_freight(spark, lake):
    fact_df = Derived(spark, make_bronze(spark, **make_valid_dataset())).read(FACT)
    lake.warehouse[FACT].overwrite(fact_df.withColumn("gross_amount", col("price")))
    (outcome,) = run_checks(lake.warehouse, [GROSS_AMOUNT_RULE]).outcomes
    assert outcome.findings["failing_rows"] == 3


def test_verify_contracts_fails_for_missing_tables_or_empty_contract_list(lake):
    assert len(verify_contracts(lake.warehouse, table_contracts()).failed) == 6
    assert not verify_contracts(lake.warehouse, []).passed


def test_schema_validation_uses_stored_schema_and_ignores_column_order(spark, lake):
    tables = Derived(spark, make_bronze(spark))
    warehouse = lake.warehouse
    customers_df = tables.read("dim_customer")
    dates_df = tables.read("dim_date")
    warehouse["dim_customer"].overwrite(
        customers_df.select(*reversed(customers_df.columns))
    )
    drifted_df = dates_df.drop("day_name").withColumns(
        {"date_key": lit("1"), "note": lit("new")}
    )
    warehouse["dim_date"].overwrite(drifted_df)

    drifts = verify_gold_schemas(warehouse)
    assert drifts["dim_customer"].passed
    assert drifts["dim_date"] == SchemaDrift(["day_name"], ["note"], ["date_key"])
    assert drifts[FACT].missing == sorted(GOLD_SCHEMAS[FACT])


def test_gate_drill_injects_and_reverts_invalid_score_by_appending(lake):
    append_to_bronze(
        lake,
        order_reviews=[
            make_review("r1"),
            make_review("r2"),
            make_review("bad", score="0", **run(2)),
        ],
    )
    stages = run_gate_drill(lake)
    actual = [
        (s.review_id, s.review_score, s.failing_rows, s.bronze_rows) for s in stages
    ]
    assert actual == [("r2", 4, 1, 3), ("r2", 99, 2, 4), ("r2", 4, 1, 5)]
    assert (
        values(lake.bronze.read("order_reviews"), "_source_file").count(PROBE_MARKER)
        == 2
    )
    assert gate_drill_passed(stages)


def test_gate_drill_fails_without_valid_review(lake):
    assert not gate_drill_passed(run_gate_drill(lake))
