"""Runnable jobs: each takes a session and a folder of input tables.

A job reads what it needs from ``<folder>/<table>.parquet``, runs its plan
and returns the result as a DataFrame.  Jobs that publish tables (staging,
the two models, quarantines, report outputs) write them under the session's
work folder (see :mod:`forecourt.session`) and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
import functools
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators import integrity
from forecourt.plans import feed as feed_plan
from forecourt.plans import (analytics, anonymous, catalog, csv_ingest, customers, erasure, estimates, history, incremental,
                             marts, published, reports, run_all)
from forecourt.session import default_warehouse, work_root
from forecourt.sources.tables import (FEED_COLUMNS, read_csv_lines, read_dial_codes,
                                      read_erasure_requests, read_feed, read_removals)
from forecourt.sources.warehouse import Warehouse

DEFAULT_AS_OF = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return feed_plan.current_rows(read_feed(spark, folder))


def _snowflake(spark: SparkSession, folder: str) -> marts.SnowflakeModel:
    return marts.SnowflakeModel(marts.stored_base(_current(spark, folder)))


def _priced(spark: SparkSession, folder: str) -> marts.PricedCarModel:
    return marts.PricedCarModel(marts.stored_base(_current(spark, folder)))


def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, default_warehouse(spark))


# -- staging and data quality ------------------------------------------------

def write_staging(spark: SparkSession, current: DataFrame, namespace: str = "staging") -> DataFrame:
    """Publish current rows as the staging table and return it as written."""
    wh = warehouse(spark)
    version = wh.publish(namespace, [("sales", current.select(*FEED_COLUMNS), None)])
    return wh.read(namespace, "sales", version)


def staging_latest_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Staging: the latest version of every sale id, written as a table."""
    return write_staging(spark, _current(spark, folder))


def staging_as_of(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Staging as it stood at ``as_of``."""
    return feed_plan.rows_as_of(read_feed(spark, folder), as_of).select(*FEED_COLUMNS)


def parse_auto(spark: SparkSession, folder: str) -> DataFrame:
    return feed_plan.parse_auto(_current(spark, folder))


def validate_sales_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every (id, rule) violation of the current rows, also written as a quarantine."""
    return published.quarantine(warehouse(spark), read_feed(spark, folder))


def duplicate_sale_ids(spark: SparkSession, folder: str) -> DataFrame:
    return feed_plan.duplicate_ids(read_feed(spark, folder))


def brand_origin_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return feed_plan.brand_origin_conflicts(_current(spark, folder))


# -- snowflake model -----------------------------------------------------------

def mart_a_countries(spark: SparkSession, folder: str) -> DataFrame:
    return _snowflake(spark, folder).countries


def mart_a_brands(spark: SparkSession, folder: str) -> DataFrame:
    model = _snowflake(spark, folder)
    return (model.brands.join(model.countries, "country_id", "left")
                 .select("brand_id", "brand_name", "country_name"))


def mart_a_models(spark: SparkSession, folder: str) -> DataFrame:
    return _snowflake(spark, folder).model_lookup


def mart_colors(spark: SparkSession, folder: str) -> DataFrame:
    return _snowflake(spark, folder).colors


def mart_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _snowflake(spark, folder).customers


def mart_a_sales(spark: SparkSession, folder: str) -> DataFrame:
    model = _snowflake(spark, folder)
    return marts.show_sales_a(model.sales, model.models, model.brands, model.colors,
                              model.customers)


def build_mart_a(spark: SparkSession, folder: str) -> DataFrame:
    """Check and publish the snowflake model; one row count per table."""
    current = _current(spark, folder).checkpoint(eager=True)
    model = marts.SnowflakeModel(marts.stored_base(current))
    _, counts = marts.build_and_publish(model, warehouse(spark), "mart_a",
                                        feed_plan.violations(current))
    return counts


# -- priced-car model ----------------------------------------------------------

def mart_b_brands(spark: SparkSession, folder: str) -> DataFrame:
    return _priced(spark, folder).brands


def mart_b_cars(spark: SparkSession, folder: str) -> DataFrame:
    return _priced(spark, folder).car_lookup


def mart_b_sales(spark: SparkSession, folder: str) -> DataFrame:
    model = _priced(spark, folder)
    return marts.show_sales_b(model.sales, model.cars, model.brands, model.customers)


def mart_b_car_colors(spark: SparkSession, folder: str) -> DataFrame:
    model = _priced(spark, folder)
    return marts.show_car_colors(model.car_colors, model.cars, model.brands, model.colors)


def build_mart_b(spark: SparkSession, folder: str) -> DataFrame:
    """Check and publish the priced-car model; one row count per table."""
    current = _current(spark, folder).checkpoint(eager=True)
    model = marts.PricedCarModel(marts.stored_base(current))
    _, counts = marts.build_and_publish(model, warehouse(spark), "mart_b",
                                        feed_plan.violations(current))
    return counts


# -- reports -----------------------------------------------------------------------

def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return marts.valid_base(_current(spark, folder))


def a_missing_consumption(spark: SparkSession, folder: str) -> DataFrame:
    return reports.a_missing_consumption_from_rows(_valid(spark, folder))


def a_brand_year_price(spark: SparkSession, folder: str) -> DataFrame:
    return reports.a_brand_year_price_from_rows(_valid(spark, folder))


def a_monthly_price(spark: SparkSession, folder: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    return reports.a_monthly_price_from_rows(_valid(spark, folder), year)


def a_customer_cars(spark: SparkSession, folder: str) -> DataFrame:
    return reports.a_customer_cars_from_rows(_valid(spark, folder))


def a_origin_price_range(spark: SparkSession, folder: str) -> DataFrame:
    return reports.a_origin_price_range_from_rows(_valid(spark, folder))


def us_phone_customers(spark: SparkSession, folder: str,
                       prefix: str = reports.DEFAULT_PREFIX) -> DataFrame:
    base = marts.valid_base(_current(spark, folder))
    return reports.prefix_customers(base.select("person_name", "phone").distinct(), prefix)


def b_missing_consumption(spark: SparkSession, folder: str) -> DataFrame:
    return reports.b_missing_consumption_from_rows(_valid(spark, folder))


def b_brand_year_price(spark: SparkSession, folder: str) -> DataFrame:
    return reports.b_brand_year_price_from_rows(_valid(spark, folder))


def b_monthly_price(spark: SparkSession, folder: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    return reports.b_monthly_price_from_rows(_valid(spark, folder), year)


def b_customer_cars(spark: SparkSession, folder: str) -> DataFrame:
    return reports.b_customer_cars_from_rows(_valid(spark, folder))


def b_origin_price_range(spark: SparkSession, folder: str) -> DataFrame:
    return reports.b_origin_price_range_from_rows(_valid(spark, folder))


# -- sales analytics -----------------------------------------------------------

def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return feed_plan.sales(read_feed(spark, folder))


def price_quantiles_by_model(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.price_quantiles_by_model(_sales(spark, folder))


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.price_outliers(_sales(spark, folder))


def model_list_price_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.model_list_price_by_year(_sales(spark, folder))


def brand_market_share(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.brand_market_share(_sales(spark, folder))


def sales_rollup_origin_brand_model(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.sales_rollup_origin_brand_model(_sales(spark, folder))


def origin_year_cube(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.origin_year_cube(_sales(spark, folder))


def electric_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.electric_share_by_year(_sales(spark, folder))


def consumption_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.consumption_by_origin(_sales(spark, folder))


def top_customers_by_revenue(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    return analytics.top_customers_by_revenue(_sales(spark, folder), k)


def same_day_multi_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.same_day_multi_purchases(_sales(spark, folder))


def late_arrivals_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.late_arrivals_by_month(_current(spark, folder))


def fill_missing_consumption(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.fill_missing_consumption(_sales(spark, folder))


def sales_by_brand_month(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.sales_by_brand_month(_sales(spark, folder))


def brand_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.brand_year_over_year(_sales(spark, folder))


def top_models_per_year(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return analytics.top_models_per_year(_sales(spark, folder), k)


def model_colour_mix(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.model_colour_mix(_sales(spark, folder))


def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_summary(_sales(spark, folder))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_cohort_retention(_sales(spark, folder))


def purchase_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.purchase_gaps(_sales(spark, folder))


def running_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.running_daily_revenue(_sales(spark, folder))


def model_price_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.model_price_moving_average(_sales(spark, folder))


def discount_band_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.discount_band_distribution(_sales(spark, folder))


# -- customers -------------------------------------------------------------------

def phone_normalisation(spark: SparkSession, folder: str) -> DataFrame:
    return customers.phone_countries(_current(spark, folder), read_dial_codes(spark, folder))


def customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    # One pass over the sales: count per customer, then place each phone.
    per_customer = customers.sales_per_customer(_sales(spark, folder)).checkpoint(eager=True)
    phone_map = customers.phone_countries(per_customer, read_dial_codes(spark, folder))
    return customers.customers_by_country(per_customer, phone_map)


def customer_identity_merge(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_identity_merge(_sales(spark, folder))


def shared_name_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.shared_name_buyers(_sales(spark, folder))


def colour_variants(spark: SparkSession, folder: str) -> DataFrame:
    return customers.colour_variants(_sales(spark, folder))


def customer_link_components(spark: SparkSession, folder: str) -> DataFrame:
    pairs = _sales(spark, folder).select("person_name", "phone").distinct()
    return customers.customer_link_components(pairs)


# -- estimates, samples and models ---------------------------------------------------

def approx_distinct_buyers_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_distinct_buyers_by_brand(_sales(spark, folder))


def approx_price_quantiles_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_price_quantiles_by_brand(_sales(spark, folder))


def sample_sales_by_brand(spark: SparkSession, folder: str, fraction: float = 0.01,
                          seed: int = 7) -> DataFrame:
    return estimates.sample_sales_by_brand(_sales(spark, folder), fraction, seed)


def brand_switching_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.brand_switching_matrix(_sales(spark, folder))


def brand_loyalty_steady_state(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.brand_loyalty_steady_state(_sales(spark, folder))


def list_price_model(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.list_price_model(_sales(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.customer_segments(_sales(spark, folder))


def monthly_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.monthly_demand_forecast(_sales(spark, folder))


# -- CSV exports -------------------------------------------------------------------

def _classified_csv(spark: SparkSession, folder: str) -> DataFrame:
    return csv_ingest.classify_lines(read_csv_lines(spark, folder)).checkpoint(eager=True)


def csv_ingest_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted CSV records, written to staging; rejected lines to a quarantine."""
    classified = _classified_csv(spark, folder)
    wh = warehouse(spark)
    version = wh.publish("csv_staging", [
        ("records", csv_ingest.accepted_records(classified), None),
        ("rejected", csv_ingest.rejected_lines(classified), None)])
    return wh.read("csv_staging", "records", version)


def csv_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    return csv_ingest.rejected_lines(_classified_csv(spark, folder))


def csv_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    return csv_ingest.file_audit(_classified_csv(spark, folder))


def merge_csv_into_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Feed staging plus parsed CSV records in one table keyed by sale id."""
    accepted = csv_ingest.accepted_records(_classified_csv(spark, folder))
    return published.merged_staging(warehouse(spark), read_feed(spark, folder), accepted)


# -- catalogue, incremental refresh, archive, everything ------------------------------

def cascade_removals(spark: SparkSession, folder: str) -> DataFrame:
    """Apply removal requests to a freshly built priced-car model and publish it."""
    current = _current(spark, folder).checkpoint(eager=True)
    model = marts.PricedCarModel(marts.stored_base(current))
    wh = warehouse(spark)
    marts.build_and_publish(model, wh, "mart_b", feed_plan.violations(current))
    tables = {t: wh.read("mart_b", t) for t in ("brands", "cars", "colors", "sales", "car_colors")}
    cars = tables["cars"].join(tables["brands"].select("brand_id", "brand_name"), "brand_id")
    result = catalog.apply_removals(read_removals(spark, folder), cars, tables["colors"],
                                    tables["car_colors"], tables["sales"])
    new_cars = tables["cars"].join(result["cars"].select("car_id"), "car_id", "left_semi")
    changed = [("colors", result["colors"].select(*marts.COLORS.column_names), marts.COLORS),
               ("cars", new_cars, marts.CARS_B),
               ("car_colors", result["car_colors"], marts.CAR_COLORS_B)]
    frames = {"brands": tables["brands"], "sales": tables["sales"],
              **{n: df.checkpoint(eager=True) for n, df, _ in changed}}
    for name, _, spec in changed:
        integrity.assert_no_violations(integrity.check_table(frames[name], spec, frames))
    integrity.assert_no_violations(integrity.check_table(frames["sales"], marts.SALES_B, frames))
    wh.publish("mart_b", [(n, frames[n], s) for n, _, s in changed],
               carry_over=["brands", "customers", "sales", "quarantine"])
    return result["outcomes"]


DEFAULT_CUT = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)


def incremental_mart_a_refresh(spark: SparkSession, folder: str, cut=DEFAULT_CUT) -> DataFrame:
    """Build the snowflake model at ``cut``, merge later arrivals, show the fact."""
    feed = read_feed(spark, folder)
    cut_ts = F.lit(cut).cast("timestamp")
    wh, namespace = warehouse(spark), published.INCREMENTAL_MODEL
    published.incremental_model(wh, feed.where(F.col("loaded_at") <= cut_ts))
    version = incremental.refresh(wh, namespace, feed_plan.current_rows(feed.where(F.col("loaded_at") > cut_ts)))
    t = {n: wh.read(namespace, n, version) for n in incremental.MODEL}
    return marts.show_sales_a(t["sales"], t["models"], t["brands"], t["colors"], t["customers"])


def sales_fact_changes(spark: SparkSession, folder: str, since=DEFAULT_CUT,
                       until=dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """What changed in the snowflake fact between two moments, written as a table for other systems."""
    feed = read_feed(spark, folder)
    before, after = (marts.SnowflakeModel(marts.valid_base(feed_plan.current_rows(
        feed.where(F.col("loaded_at") <= F.lit(moment).cast("timestamp")))).checkpoint(eager=True)) for moment in (since, until))
    facts = [m.natural_sales.withColumn("discount", F.col("discount").cast("decimal(10,2)")) for m in (before, after)]
    return published.publish_one(warehouse(spark), "fact_changes", "sales", incremental.fact_changes(*facts))


def archive_sales_by_month(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write valid sales partitioned by year and month; rows per written partition.

    Every feed folder has one archive in the warehouse unless ``target`` names
    another, so a rerun writes only the months that changed since.
    """
    return published.sales_archive(read_feed(spark, folder), target or _archive_path(spark, folder))


def _archive_path(spark: SparkSession, folder: str) -> str:
    return f"{default_warehouse(spark)}/archive/{hashlib.sha256(folder.encode()).hexdigest()[:16]}"


def run_all_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the feed, build and publish both models, then every report."""
    return run_all.run_all(spark, read_feed(spark, folder), warehouse(spark))


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Held-back current rows per validation rule and sale month."""
    current = _current(spark, folder).checkpoint(eager=True)
    return feed_plan.quarantine_summary(current)


# -- history and audits ---------------------------------------------------------

def staging_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each sale with its validity span, written as a table."""
    return published.sales_history(warehouse(spark), read_feed(spark, folder))


def month_close_restatement(spark: SparkSession, folder: str) -> DataFrame:
    return history.month_close_restatement(read_feed(spark, folder))


def price_index_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly list-price index per origin over the models of the priced-car model."""
    origins = _priced(spark, folder).loadable_brands.select(F.col("brand_name").alias("model"), "origin")
    return history.price_index_by_origin(_sales(spark, folder), origins)


def catalog_audit(spark: SparkSession, folder: str, months: int = 12) -> DataFrame:
    """Cars and colours that no sale of the last ``months`` months has used."""
    model = _priced(spark, folder)
    return history.catalog_audit(model.loaded, model.base, months)


# -- exports, erasure and the wide table ------------------------------------------

def export_sales_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Current sales as a new folder of CSV files in the dealers' format, read back from it."""
    return published.sales_export(warehouse(spark), read_feed(spark, folder))


def erase_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Erase people who ask for it from the feed, write it and both models anew; show staging."""
    wh = warehouse(spark)
    cleaned = erasure.erase_customers(read_feed(spark, folder), read_erasure_requests(spark, folder))
    version = wh.publish("erased_feed", [("sales", cleaned, None)])
    staged = write_staging(spark, feed_plan.current_rows(wh.read("erased_feed", "sales", version)))
    violations, base = feed_plan.violations(staged), marts.stored_base(staged)
    for model, namespace in ((marts.SnowflakeModel, "mart_a"), (marts.PricedCarModel, "mart_b")):
        marts.build_and_publish(model(base), wh, namespace, violations)
    return staged


def erase_derived_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Erase people from the feed and from everything published from it.

    Shows per table how many rows are theirs.  Folders that only earlier
    readers used are listed in ``former_versions.folders``, to be deleted.
    """
    wh = warehouse(spark)
    cleaned = erasure.erase_customers(read_feed(spark, folder), read_erasure_requests(spark, folder))
    feed = published.publish_one(wh, "erased_feed", "sales", cleaned)
    records = csv_ingest.accepted_records(_classified_csv(spark, folder))
    tables = published.renew(wh, published.Inputs(feed, records, read_dial_codes(spark, folder), _archive_path(spark, folder)))
    namespaces = ["erased_feed", "staging", "mart_a", "mart_b", "reports", "quarantine", published.INCREMENTAL_MODEL,
                  "history", "merged_staging", "analytics", "customers"]
    published.publish_one(wh, "former_versions", "folders", published.former_versions(wh, namespaces))
    return published.count_erased(tables, erasure.ERASED)


def enriched_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid sale with its car, buyer and place in the buyer's history, written as a table."""
    return published.enriched_sales(warehouse(spark), read_feed(spark, folder), read_dial_codes(spark, folder))


def publish_anonymous_sales(spark: SparkSession, folder: str, least_buyers: int = 10) -> DataFrame:
    """Sales figures for outsiders, each resting on at least ``least_buyers`` buyers, written as a table."""
    sales = anonymous.described_sales(_sales(spark, folder), read_dial_codes(spark, folder))
    return published.publish_one(warehouse(spark), "public", "sales", anonymous.anonymous_figures(sales, least_buyers))


def mistyped_buyer_phones(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers who probably appear as two people because a phone was mistyped once."""
    return customers.mistyped_phones(_sales(spark, folder))


def _with_work_folder(job):
    """Make sure the session has its shared work folder before the job runs.

    Jobs checkpoint intermediate results, which needs the session's
    checkpoint folder; a session built elsewhere may not have set it yet.
    """
    @functools.wraps(job)
    def run(spark: SparkSession, folder: str, *args, **kwargs) -> DataFrame:
        work_root(spark)
        return job(spark, folder, *args, **kwargs)
    return run


for _name, _job in list(globals().items()):
    if (callable(_job) and not _name.startswith("_") and getattr(_job, "__module__", None) == __name__
            and _name not in ("warehouse", "write_staging")):
        globals()[_name] = _with_work_folder(_job)
