"""Estimates checked against exact answers and their stated error bounds."""

import datetime as dt
import math
from statistics import median

import pytest
from pyspark.sql import functions as F

from forecourt.plans import estimates
from forecourt.plans import feed as feed_plan
from forecourt.sources.tables import read_feed
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def sales(spark):
    return feed_plan.sales(read_feed(spark, data_dir("sf0.01"))).checkpoint(eager=True)


def test_distinct_buyers_within_five_percent(sales):
    est = {r["brand"]: r["buyers_est"] for r in estimates.approx_distinct_buyers_by_brand(sales).collect()}
    exact = {r[0]: r[1] for r in sales.select("brand", "person_name", "phone").distinct()
             .groupBy("brand").count().collect()}
    assert set(est) == set(exact)
    for brand, n in exact.items():
        if n < 100:
            assert est[brand] == n
        else:
            assert abs(est[brand] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(sales):
    got = {r["brand"]: r for r in estimates.approx_price_quantiles_by_brand(sales).collect()}
    prices = {}
    for r in sales.select("brand", "price").collect():
        prices.setdefault(r[0], []).append(r[1])
    for brand, values in prices.items():
        values.sort()
        n = len(values)
        assert got[brand]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[brand][col]]
            assert ranks and min(abs(x - target) for x in ranks) <= max(1, 0.01 * n)


def test_sample_is_reproducible_and_within_bounds(sales):
    a = estimates.sample_sales_by_brand(sales, 0.05, seed=3)
    b = estimates.sample_sales_by_brand(sales.repartition(13), 0.05, seed=3)
    ids_a = sorted(r[0] for r in a.select("id").collect())
    assert ids_a == sorted(r[0] for r in b.select("id").collect())
    assert len(ids_a) == len(set(ids_a))
    kept = {r[0]: r[1] for r in a.groupBy("brand").count().collect()}
    for brand, n in {r[0]: r[1] for r in sales.groupBy("brand").count().collect()}.items():
        k = kept.get(brand, 0)
        assert abs(k - n * 0.05) <= 4 * math.sqrt(n * 0.05) + 2


def test_list_price_model_quality(sales):
    pred = estimates.list_price_model(sales)
    joined = pred.join(sales.select("id", "price"), "id").collect()
    assert joined
    assert median(abs(r["predicted"] - float(r["price"])) / float(r["price"]) for r in joined) <= 0.05
    assert pred.count() == sales.where(F.year("date") == 2024).count()


def test_forecast_follows_a_large_models_own_growth(spark):
    """Made-up sales: one model triples from 200 to 600, a market of others stays level."""
    def year_of(model, year, n):
        return [(model, year, dt.date(year, i % 12 + 1, 1)) for i in range(n)]

    rows = year_of("up", 2022, 200) + year_of("up", 2023, 600)
    rows += year_of("level", 2022, 4000) + year_of("level", 2023, 4000) + year_of("tiny", 2022, 1) + year_of("tiny", 2023, 3)
    sales = spark.createDataFrame(rows, "model string, year int, date date")
    units = {r["model"]: r["u"] for r in estimates.monthly_demand_forecast(sales).groupBy("model")
             .agg(F.sum("forecast_units").alias("u")).collect()}
    assert 1600 < units["up"] <= 1800 and 3900 < units["level"] < 4100 and 3 <= units["tiny"] < 4
