"""Sales analytics over valid current sales.

Every function takes the frame built by :func:`forecourt.plans.feed.sales`:
the raw columns plus ``brand`` (first word of the description), ``model``
(description before its comma), ``color_name``, ``net`` (exact discounted
price, NULL with a NULL discount) and ``year``.

Aggregations are grouped on small keys (year, brand, model, month), so they
aggregate partially in every task before the shuffle; windows run over
those aggregates, never over raw sales of a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions import dates, money
from forecourt.operators.quantiles import nearest_rank_quantiles
from forecourt.operators.ranking import top_k_global, top_k_per_group
from forecourt.operators.sequence import previous_in_order

CUSTOMER = ["person_name", "phone"]


def price_quantiles_by_model(sales: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of list price per model."""
    q = nearest_rank_quantiles(sales, ["model"], "price", {"p50": 0.5, "p90": 0.9})
    return q.select("model", F.col("n").cast("long"), F.col("p50").cast("decimal(18,2)"),
                    F.col("p90").cast("decimal(18,2)"))


def price_outliers(sales: DataFrame, tolerance: float = 0.25) -> DataFrame:
    """Sales priced more than ``tolerance`` away from their model-year median."""
    sales = sales.select("id", "model", "year", "price").checkpoint(eager=True)
    medians = nearest_rank_quantiles(sales, ["model", "year"], "price", {"median_price": 0.5})
    joined = sales.join(medians.select("model", "year", "median_price"), ["model", "year"])
    far = F.abs(F.col("price") - F.col("median_price")) > F.lit(tolerance) * F.col("median_price")
    return joined.where(far).select(
        "id", "model", F.col("year").cast("int"), "price",
        F.col("median_price").cast("decimal(18,2)"),
        (F.col("price").cast("double") / F.col("median_price").cast("double")).alias("ratio"))


def _mode(df: DataFrame, groups: list[str], value: str, out: str) -> DataFrame:
    """Most frequent non-null value per group, ties to the smallest; with counts."""
    counts = (df.where(F.col(value).isNotNull()).groupBy(*groups, value)
                .agg(F.count(F.lit(1)).alias("_c")))
    w = Window.partitionBy(*groups).orderBy(F.col("_c").desc(), F.col(value).asc())
    return (counts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
                  .select(*groups, F.col(value).alias(out), F.col("_c").alias(f"{out}_count")))


def model_list_price_by_year(sales: DataFrame) -> DataFrame:
    """Most common price per model and year, and how many sales used it."""
    counts = (sales.groupBy("model", "year", "price").agg(F.count(F.lit(1)).alias("n"))
                   .checkpoint(eager=True))
    w = Window.partitionBy("model", "year").orderBy(F.col("n").desc(), F.col("price").asc())
    mode = (counts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
                  .select("model", "year", F.col("price").alias("list_price"),
                          F.col("n").alias("list_price_count")))
    totals = counts.groupBy("model", "year").agg(F.sum("n").cast("long").alias("sales"))
    return (totals.join(mode, ["model", "year"])
                  .select("model", F.col("year").cast("int"), "list_price", "sales",
                          F.col("list_price_count").alias("at_list"),
                          money.ratio(F.col("list_price_count"), F.col("sales")).alias("share")))


def brand_market_share(sales: DataFrame) -> DataFrame:
    """Each brand's share of its year's units and net revenue."""
    per = sales.groupBy("year", "brand").agg(F.count(F.lit(1)).alias("units"),
                                             F.sum("net").alias("revenue"))
    year = Window.partitionBy("year")
    return per.select(
        F.col("year").cast("int"), "brand", "units",
        money.ratio(F.col("units"), F.sum("units").over(year)).alias("unit_share"),
        money.ratio(F.col("revenue"), F.sum("revenue").over(year)).alias("revenue_share"))


def sales_rollup_origin_brand_model(sales: DataFrame) -> DataFrame:
    """Units and revenue from model up to brand, origin and a grand total."""
    rolled = (sales.select(F.col("brand_origin").alias("origin"), "brand", "model", "net")
                   .rollup("origin", "brand", "model")
                   .agg(F.count(F.lit(1)).alias("units"),
                        money.sum_2dp("net").alias("revenue"),
                        F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, "model").when(F.col("_gid") == 1, "brand")
              .when(F.col("_gid") == 3, "origin").otherwise("total"))
    return rolled.select(level.alias("level"), "origin", "brand", "model", "units", "revenue")


def origin_year_cube(sales: DataFrame) -> DataFrame:
    """Units for every origin and year, with subtotals over either and both."""
    cubed = (sales.select(F.col("brand_origin").alias("origin"), "year")
                  .cube("origin", "year")
                  .agg(F.count(F.lit(1)).alias("units"),
                       F.grouping("origin").alias("_go"), F.grouping("year").alias("_gy")))
    return cubed.select("origin", F.col("year").cast("int"),
                        (F.col("_go") == 1).alias("all_origins"),
                        (F.col("_gy") == 1).alias("all_years"), "units")


def electric_share_by_year(sales: DataFrame) -> DataFrame:
    """Share of each year's sales without fuel consumption."""
    per = sales.groupBy("year").agg(
        F.count(F.lit(1)).alias("sales"),
        F.count_if(F.col("gasoline_consumption").isNull()).alias("no_consumption"))
    return per.select(F.col("year").cast("int"), "sales", "no_consumption",
                      money.percent(F.col("no_consumption"), F.col("sales")).alias("pct"))


def consumption_by_origin(sales: DataFrame) -> DataFrame:
    """Sales-weighted mean fuel consumption per origin (NULL origin a group)."""
    return sales.groupBy(F.col("brand_origin").alias("origin")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.count("gasoline_consumption").alias("with_consumption"),
        money.mean_2dp("gasoline_consumption").alias("avg_consumption"))


def customer_totals(sales: DataFrame) -> DataFrame:
    """Exact net spend per customer; customers with no non-null net are left out."""
    return (sales.groupBy(*CUSTOMER).agg(F.sum("net").alias("_total"))
                 .where(F.col("_total").isNotNull()))


def top_customers_by_revenue(sales: DataFrame, k: int = 100) -> DataFrame:
    """Customers ranked by total net spend, rank <= k with ties kept."""
    ranked = top_k_global(customer_totals(sales).checkpoint(eager=True), "_total", k)
    return ranked.select(*CUSTOMER, F.round("_total", 2).cast("decimal(38,2)").alias("total_net"),
                         F.col("rank").cast("int"))


def same_day_multi_purchases(sales: DataFrame) -> DataFrame:
    """Customers with two or more purchases on one day, and the models bought."""
    per = sales.groupBy(*CUSTOMER, F.col("date").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.array_sort(F.collect_list("model")).alias("models"))
    return per.where(F.col("purchases") >= 2)


def late_arrivals_by_month(current: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per sale month: records, late ones (arrived over a week after the sale)."""
    rows = current.where(F.col("date").isNotNull()).select(
        dates.month_start("date").alias("month"),
        dates.days_between(dates.utc_date("loaded_at"), "date").alias("delay"))
    per = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("delay") > late_after_days).alias("late"),
        F.max("delay").cast("int").alias("max_delay_days"))
    return per.select("month", "records", "late",
                      money.ratio(F.col("late"), F.col("records")).alias("late_share"),
                      "max_delay_days")


def fill_missing_consumption(sales: DataFrame) -> DataFrame:
    """Missing consumption filled with the model's most common known value."""
    sales = sales.select("id", "model", "gasoline_consumption").checkpoint(eager=True)
    mode = _mode(sales, ["model"], "gasoline_consumption", "filled")
    gaps = sales.where(F.col("gasoline_consumption").isNull()).select("id", "model")
    return gaps.join(mode.select("model", "filled"), "model").select("id", "model", "filled")


def sales_by_brand_month(sales: DataFrame) -> DataFrame:
    """Units, net revenue and mean net price per brand and month."""
    return sales.groupBy("brand", dates.month_start("date").alias("month")).agg(
        F.count(F.lit(1)).alias("units"),
        money.sum_2dp("net").alias("revenue"),
        money.mean_net_2dp("price", "discount").alias("avg_net"))


def brand_year_over_year(sales: DataFrame) -> DataFrame:
    """Yearly units per brand against the previous calendar year."""
    per = sales.groupBy("brand", "year").agg(F.count(F.lit(1)).alias("units"))
    prev = per.select("brand", (F.col("year") + 1).alias("year"), F.col("units").alias("units_prev"))
    joined = per.join(prev, ["brand", "year"], "left")
    growth = F.when(F.col("units_prev").isNotNull(),
                    money.percent(F.col("units") - F.col("units_prev"), F.col("units_prev")))
    return joined.select("brand", F.col("year").cast("int"), "units", "units_prev",
                         growth.alias("growth_pct"))


def top_models_per_year(sales: DataFrame, k: int = 10) -> DataFrame:
    """Best-selling models of each year, rank <= k with ties kept."""
    per = sales.groupBy("year", "model").agg(F.count(F.lit(1)).alias("units"))
    return top_k_per_group(per, ["year"], "units", k).select(
        F.col("year").cast("int"), "model", "units", F.col("rank").cast("int"))


def model_colour_mix(sales: DataFrame) -> DataFrame:
    """Each colour's share of its model's sales."""
    per = sales.groupBy("model", F.col("color_name").alias("colour")).agg(
        F.count(F.lit(1)).alias("units"))
    return per.withColumn("share", money.ratio(F.col("units"),
                                               F.sum("units").over(Window.partitionBy("model"))))


def customer_summary(sales: DataFrame) -> DataFrame:
    """Purchases, first and last sale, net spend and distinct models per customer."""
    return sales.groupBy(*CUSTOMER).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.min("date").alias("first_sale"), F.max("date").alias("last_sale"),
        money.sum_2dp("net").alias("total_net"),
        F.count_distinct("model").alias("distinct_models"))


def customer_cohort_retention(sales: DataFrame) -> DataFrame:
    """Share of each first-purchase-year cohort buying again in later years."""
    active = sales.select(*CUSTOMER, "year").distinct().checkpoint(eager=True)
    first = active.groupBy(*CUSTOMER).agg(F.min("year").alias("cohort"))
    tagged = active.join(first, CUSTOMER)
    per = (tagged.groupBy("cohort", (F.col("year") - F.col("cohort")).alias("years_after"))
                 .agg(F.count(F.lit(1)).alias("active")))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    last = per.groupBy("cohort").agg(F.max(F.col("cohort") + F.col("years_after")).alias("_last"))
    # One row per cohort year: the overall last year is a window over that small table.
    bounds = last.select("cohort", F.max("_last").over(Window.partitionBy()).alias("_last"))
    grid = (sizes.join(bounds, "cohort")
                 .select("cohort", "cohort_size",
                         F.explode(F.sequence(F.lit(0), F.col("_last") - F.col("cohort")))
                          .alias("years_after")))
    return (grid.join(per, ["cohort", "years_after"], "left")
                .select(F.col("cohort").cast("int"), F.col("years_after").cast("int"),
                        "cohort_size", F.coalesce("active", F.lit(0)).cast("long").alias("active"),
                        money.ratio(F.coalesce("active", F.lit(0)), F.col("cohort_size"))
                        .alias("share")))


def purchase_gaps(sales: DataFrame) -> DataFrame:
    """Days since the same customer's previous purchase (by date, then id).

    The previous purchase is found without sending a customer's whole
    history to one task (see :mod:`forecourt.operators.sequence`).
    """
    rows = previous_in_order(sales.select(*CUSTOMER, "id", "date"), CUSTOMER, ["date", "id"],
                             ["id", "date"])
    return rows.where(F.col("prev_id").isNotNull()).select(
        "id", *CUSTOMER, "prev_id", F.datediff("date", "prev_date").alias("gap_days"))


def running_daily_revenue(sales: DataFrame) -> DataFrame:
    """Daily net revenue and its running total since the first sale day.

    The running total is a window over one row per calendar day, which
    grows with the time span, not with the number of sales.
    """
    daily = sales.groupBy(F.col("date").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("units"),
        F.coalesce(money.sum_2dp("net"), F.lit(0).cast("decimal(38,2)")).alias("revenue"))
    running = Window.orderBy("sale_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("sale_date", "units", "revenue",
                        F.sum("revenue").over(running).cast("decimal(38,2)").alias("running"))


def model_price_moving_average(sales: DataFrame, days: int = 28) -> DataFrame:
    """Trailing ``days``-day mean list price per model on each day it sold."""
    daily = sales.groupBy("model", F.col("date").alias("sale_date")).agg(
        F.sum(money.price_cents("price")).alias("_cents"), F.count("price").alias("_n"))
    w = (Window.partitionBy("model").orderBy(F.unix_date("sale_date"))
               .rangeBetween(-(days - 1), Window.currentRow))
    rolled = daily.select("model", "sale_date",
                          F.sum("_cents").over(w).alias("_cents"), F.sum("_n").over(w).alias("_n"))
    return rolled.select("model", "sale_date", F.col("_n").cast("long").alias("sales_28d"),
                         money.cents_to_amount(money.round_div(F.col("_cents"), F.col("_n")))
                         .alias("avg_price_28d"))


def discount_band(d) -> F.Column:
    """Discount band of a percent discount."""
    d = F.col(d) if isinstance(d, str) else d
    return (F.when(d.isNull(), "none").when(d < 0, "negative").when(d == 0, "0")
             .when(d <= 5, "0-5").when(d <= 10, "5-10").when(d <= 20, "10-20")
             .when(d <= 30, "20-30").when(d < 100, "30-100").when(d == 100, "100")
             .otherwise("over_100"))


def discount_band_distribution(sales: DataFrame) -> DataFrame:
    """Sales per discount band and year, with the share of the year."""
    per = sales.groupBy("year", discount_band("discount").alias("band")).agg(
        F.count(F.lit(1)).alias("sales"))
    return per.select(F.col("year").cast("int"), "band", "sales",
                      money.ratio(F.col("sales"), F.sum("sales").over(Window.partitionBy("year")))
                      .alias("share"))
