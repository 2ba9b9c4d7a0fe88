from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from forecourt.operators.materialize import materialize
from forecourt.plans import feed as feed_plan
from forecourt.plans import marts
from tests import golden

D = Decimal


@pytest.fixture(scope="module")
def valid(spark):
    return marts.valid_base(feed_plan.current_rows(golden.feed(spark))).checkpoint(eager=True)


def test_brand_with_two_origins_is_quarantined(spark):
    rows = golden.ROWS + [(8, "Alfa City, red", D("6.5"), D("9100.00"), golden.ROWS[0][4], "Ed Fox",
                           "+1-555-0105", D("0"), "Spain")]
    current = feed_plan.current_rows(golden.feed(spark, rows))
    model_a = marts.SnowflakeModel(marts.valid_base(current))
    assert {r[0] for r in model_a.natural_sales.select("brand_name").distinct().collect()} == {"Volt", "Nomad"}
    held = model_a.quarantine(feed_plan.violations(current))
    assert held.where(F.col("rule") == "brand_origin_conflict").count() == 5
    model_b = marts.PricedCarModel(marts.valid_base(current))
    names = {r[0] for r in model_b.natural_sales.select("brand_name").distinct().collect()}
    assert names == {"Alfa Grand Tour", "Volt Model E", "Nomad X1"}


def test_invalid_rows_and_corrections(spark):
    rows = golden.ROWS + [(9, "Bad", D("1"), D("1.00"), golden.ROWS[0][4], "X", "+1", D("0"), "Italy"),
                          (10, "Alfa City, red", D("6.5"), None, golden.ROWS[0][4], "X", "+1", D("0"), "Italy")]
    df = golden.feed(spark, rows)
    fixed = golden.feed(spark, [(10, "Alfa City, red", D("6.5"), D("9100.00"), golden.ROWS[0][4], "X", "+1",
                                 D("0"), "Italy")]).withColumn("loaded_at", F.col("loaded_at") + F.expr("INTERVAL 1 DAY"))
    current = feed_plan.current_rows(df.unionByName(fixed).unionByName(df))
    assert current.count() == 9
    rules = {(r[0], r[1]) for r in feed_plan.violations(current).collect()}
    assert rules == {(9, "no_colour")}


def test_brand_status_sorts_only_distinct_origins(spark):
    base = materialize(spark.createDataFrame(
        [("Alfa", "Italy"), ("Alfa", "Italy"), ("Volt", "USA"), ("Volt", "Japan"), ("Nix", None)], "brand_a string, brand_origin string"))
    status = marts.origin_status(base, "brand_a")
    assert {(r["brand_name"], r["conflict"]) for r in status.collect()} == {("Alfa", False), ("Volt", True), ("Nix", None)}
    # The last step of the plan reads the stored rows: they meet a hash aggregation first.
    steps = [line for line in status._jdf.queryExecution().sparkPlan().toString().splitlines() if "Aggregate(" in line]
    assert "HashAggregate(" in steps[-1]


def test_facts_are_shown_without_sorting_them(spark, valid):
    model = marts.PricedCarModel(valid)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        # No table counts as small by its size alone.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        shown = marts.show_sales_b(model.sales, model.cars, model.brands, model.customers)
        assert shown.count() == model.sales.count()
        assert "SortMergeJoin" not in shown._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
