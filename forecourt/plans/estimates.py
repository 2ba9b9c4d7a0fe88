"""Estimates, samples, customer behaviour models and forecasts.

These jobs answer questions whose answer is an estimate (distinct buyers,
approximate quantiles), a sample, or a model fitted to the sales history.
All fitting is done with aggregations that combine partially in every task
(sums of products for least squares, counts for transition tables), so a
hot model or brand costs no more than any other and nothing but a handful
of scalars reaches the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions import money
from forecourt.operators.markov import stationary_shares
from forecourt.operators.quantiles import approx_quantiles
from forecourt.operators.sequence import previous_in_order

CUSTOMER = ["person_name", "phone"]

# Base-2 logarithm of the entries a distinct-count sketch keeps.  Up to that
# many buyers are counted exactly; beyond, the standard error is below 1 %.
SKETCH_LOG_ENTRIES = 14


def approx_distinct_buyers_by_brand(sales: DataFrame) -> DataFrame:
    """Distinct buyers per brand from a theta sketch, in one pass.

    A sketch that is not yet full holds every buyer, so small counts are exact.
    """
    buyers = F.theta_sketch_agg(F.xxhash64("person_name", "phone"), SKETCH_LOG_ENTRIES)
    return sales.groupBy("brand").agg(F.count(F.lit(1)).alias("sales"),
                                      F.theta_sketch_estimate(buyers).cast("long").alias("buyers_est"))


def approx_price_quantiles_by_brand(sales: DataFrame) -> DataFrame:
    """Median and 90th percentile of list price per brand, rank error <= n / 10000."""
    q = approx_quantiles(sales, ["brand"], "price", {"p50": 0.5, "p90": 0.9})
    return q.select("brand", F.col("n").cast("long"), F.col("p50").cast("decimal(18,2)"),
                    F.col("p90").cast("decimal(18,2)"))


def sample_sales_by_brand(sales: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Bernoulli sample: each sale kept with probability ``fraction``.

    The coin is a hash of (sale id, seed), so the same seed and input give
    the same sample however the data is partitioned, and every brand is
    sampled at the same rate.
    """
    unit = (F.pmod(F.xxhash64(F.col("id"), F.lit(seed)), F.lit(1 << 53)).cast("double")
            / F.lit(float(1 << 53)))
    return (sales.where(unit < F.lit(fraction))
                 .select("id", "brand", "model", "price", F.col("date").alias("sale_date")))


def brand_switching_matrix(sales: DataFrame) -> DataFrame:
    """Transitions from each sale's brand to the same customer's next brand.

    Each sale is paired with the customer's previous sale (by date, then
    id) without sending a customer's history to one task.
    """
    pairs = (previous_in_order(sales.select(*CUSTOMER, "id", "date", "brand"), CUSTOMER,
                               ["date", "id"], ["id", "brand"])
             .where(F.col("prev_id").isNotNull())
             .select(F.col("prev_brand").alias("from_brand"), F.col("brand").alias("to_brand")))
    counts = pairs.groupBy("from_brand", "to_brand").agg(F.count(F.lit(1)).alias("transitions"))
    return counts.withColumn(
        "share", money.ratio(F.col("transitions"),
                             F.sum("transitions").over(Window.partitionBy("from_brand"))))


def brand_loyalty_steady_state(sales: DataFrame, damping: float = 0.85) -> DataFrame:
    """Long-run share of purchases per brand implied by brand switching."""
    matrix = brand_switching_matrix(sales)
    states = sales.select(F.col("brand").alias("state")).distinct()
    edges = matrix.select(F.col("from_brand").alias("src"), F.col("to_brand").alias("dst"),
                          F.col("share").alias("p"))
    return stationary_shares(states, edges, damping).select(F.col("state").alias("brand"), "share")


# -- list price model ------------------------------------------------------------

EPOCH = dt.date(2019, 1, 1)


def _years(date_col: str = "date") -> F.Column:
    return F.datediff(F.col(date_col), F.lit(EPOCH)).cast("double") / F.lit(365.25)


def fit_price_trend(train: DataFrame, group: str) -> DataFrame:
    """Per group, least squares of log(price) on time: intercept, slope, n, spread.

    Sums of t, y, t*t and t*y combine partially in every task.
    """
    t, y = _years(), F.log(F.col("price").cast("double"))
    return (train.where(F.col("price") > 0).groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.sum(t).alias("st"), F.sum(y).alias("sy"),
        F.sum(t * t).alias("stt"), F.sum(t * y).alias("sty"))
        .select(group, "n", "st", "sy",
                (F.col("stt") - F.col("st") * F.col("st") / F.col("n")).alias("vtt"),
                (F.col("sty") - F.col("st") * F.col("sy") / F.col("n")).alias("vty")))


def list_price_model(sales: DataFrame, cutoff: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Predict list prices of the year from ``cutoff`` on, trained on earlier sales.

    Each model gets its own log-linear price trend; a model with too little
    spread in time borrows the pooled slope, a model never seen before the
    cutoff uses its brand's level, and a brand never seen uses the overall
    level.  Features are model, brand and sale date only.
    """
    sales = sales.select("id", "model", "brand", "date", "price").checkpoint(eager=True)
    train = sales.where(F.col("date") < F.lit(cutoff))
    test = sales.where((F.col("date") >= F.lit(cutoff)) & (F.col("date") < F.add_months(F.lit(cutoff), 12)))
    per_model = fit_price_trend(train, "model").checkpoint(eager=True)
    pooled = per_model.agg((F.sum("vty") / F.sum("vtt")).alias("b")).first()["b"] or 0.0
    models = per_model.select(
        "model",
        F.when(F.col("vtt") / F.col("n") > F.lit(0.05), F.col("vty") / F.col("vtt"))
         .otherwise(F.lit(pooled)).alias("_b"),
        (F.col("sy") / F.col("n")).alias("_ybar"), (F.col("st") / F.col("n")).alias("_tbar"))
    per_brand = fit_price_trend(train, "brand").select(
        "brand", (F.col("sy") / F.col("n")).alias("_bybar"), (F.col("st") / F.col("n")).alias("_btbar"))
    overall = train.where(F.col("price") > 0).agg(
        F.avg(F.log(F.col("price").cast("double"))).alias("y"), F.avg(_years()).alias("t")).first()
    t = _years()
    level = F.coalesce(
        F.col("_ybar") + F.col("_b") * (t - F.col("_tbar")),
        F.col("_bybar") + F.lit(pooled) * (t - F.col("_btbar")),
        F.lit(overall["y"] or 0.0) + F.lit(pooled) * (t - F.lit(overall["t"] or 0.0)))
    return (test.join(models, "model", "left")
                .join(per_brand, "brand", "left")
                .select("id", F.exp(level).alias("predicted")))


# -- customer segments -----------------------------------------------------------------

SEGMENT_QUANTILES = [0.2, 0.4, 0.6, 0.8]


def _score(col: str, cuts: list, higher_is_better: bool = True) -> F.Column:
    above = sum((F.col(col) > F.lit(c)).cast("int") for c in cuts)
    return (F.lit(1) + above) if higher_is_better else (F.lit(5) - above)


def customer_segments(sales: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores (1-5) and a named segment per customer.

    Score cut points are quintiles from a quantile sketch over all
    customers; only those twelve numbers reach the driver.
    """
    per = sales.groupBy(*CUSTOMER).agg(
        F.max("date").alias("_last"), F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("net"), F.lit(0)).cast("double").alias("monetary")).checkpoint(eager=True)
    last_day = per.agg(F.max("_last").alias("d")).first()["d"]
    per = per.select(*CUSTOMER, F.datediff(F.lit(last_day), F.col("_last")).alias("recency_days"),
                     "frequency", "monetary").checkpoint(eager=True)
    cuts = per.agg(*[F.percentile_approx(c, SEGMENT_QUANTILES, 10000).alias(c)
                     for c in ("recency_days", "frequency", "monetary")]).first()
    scored = per.select(
        "*",
        _score("recency_days", cuts["recency_days"], higher_is_better=False).alias("r_score"),
        _score("frequency", cuts["frequency"]).alias("f_score"),
        _score("monetary", cuts["monetary"]).alias("m_score"))
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    segment = (F.when((r >= 4) & (f >= 4) & (m >= 4), "champions")
                .when((r >= 3) & (f >= 4), "loyal")
                .when((r >= 4) & (f <= 2), "new")
                .when((r <= 2) & (f >= 3), "at_risk")
                .when((r <= 2) & (f <= 2), "lost")
                .when(m >= 4, "big_spenders")
                .otherwise("regular"))
    return scored.withColumn("segment", segment)


# -- demand forecast ---------------------------------------------------------------------

# Units of last year's sales that the market's growth counts for in a model's.
GROWTH_PRIOR = 20


def monthly_demand_forecast(sales: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Next year's monthly units per model: last year's volume, trend and seasonality.

    For each model: the units of the last year with sales, times its growth
    against the year before, spread over the months by
    the model's seasonal profile, smoothed toward the profile of all sales.  A model's growth is drawn toward that of all
    sales by as much as ``GROWTH_PRIOR`` more units would, so a few sales more
    or less don't pass for a trend while a large model keeps its own.
    """
    monthly = sales.groupBy("model", "year", F.month("date").alias("m")).agg(
        F.count(F.lit(1)).alias("units")).checkpoint(eager=True)
    last_year = monthly.agg(F.max("year").alias("y")).first()["y"]
    if last_year is None:
        return monthly.select("model", F.lit(None).cast("date").alias("month"),
                              F.lit(None).cast("double").alias("forecast_units")).limit(0)
    yearly = monthly.groupBy("model").agg(
        F.sum(F.when(F.col("year") == last_year, F.col("units")).otherwise(0)).alias("_last"),
        F.sum(F.when(F.col("year") == last_year - 1, F.col("units")).otherwise(0)).alias("_prev"),
        F.sum("units").alias("_all"))
    everyone = Window.partitionBy()
    market = F.coalesce(F.try_divide(F.sum("_last").over(everyone), F.sum("_prev").over(everyone)), F.lit(1.0))
    yearly = yearly.withColumn("_growth", (F.col("_last") + GROWTH_PRIOR * market) / (F.col("_prev") + GROWTH_PRIOR))
    overall = monthly.groupBy("m").agg(F.sum("units").alias("_mu"))
    overall = overall.select("m", (F.col("_mu") / F.sum("_mu").over(Window.partitionBy())).alias("_g"))
    per_model = monthly.groupBy("model", "m").agg(F.sum("units").alias("_u"))
    grid = yearly.select("model", "_last", "_all", "_growth",
                         F.explode(F.sequence(F.lit(1), F.lit(12))).alias("m"))
    profile = (grid.join(per_model, ["model", "m"], "left").join(F.broadcast(overall), "m", "left")
                   .select("model", "m", "_last", "_growth",
                           ((F.coalesce("_u", F.lit(0)) + F.lit(smoothing * 12) * F.coalesce("_g", F.lit(1 / 12)))
                            / (F.col("_all") + F.lit(smoothing * 12))).alias("_share")))
    return profile.select(
        "model", F.make_date(F.lit(last_year + 1), F.col("m"), F.lit(1)).alias("month"),
        (F.col("_last") * F.col("_growth") * F.col("_share")).alias("forecast_units"))
