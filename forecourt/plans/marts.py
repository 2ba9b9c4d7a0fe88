"""The two normalised dealership models built from valid sale rows.

*Snowflake model* (``mart_a``): countries -> brands -> models -> sales, with
colours and customers.  A brand is the first word of the description and a
model is (model words, brand, fuel consumption).

*Priced-car model* (``mart_b``): brands (brand-with-model text, origin
inline) -> cars (brand, consumption, list price) -> sales, plus colours,
customers and a car/colour bridge.

Both models load only brands whose origin is single-valued; rows of a brand
with two different origins are quarantined.  Facts refer to dimensions by
their whole natural grain (null-safe on consumption), so every loaded raw
sale gives exactly one fact.  Dimensions get dense surrogate keys.

Every keyed dimension is written once and read back.  Its stored size is
then known: small ones are broadcast into the fact joins, the others shuffled
and hashed, so that a popular car or a large buyer needs no memory of its own.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions import money
from forecourt.operators.integrity import (ForeignKey, TableSpec, assert_no_violations, assert_rows_valid,
                                           check_keys, check_table, count_while_writing)
from forecourt.operators.keys import assign_dense_keys
from forecourt.operators.materialize import lookup_side, materialize
from forecourt.plans import feed as feed_plan
from forecourt.sources.warehouse import Warehouse, new_version

# -- table specifications ----------------------------------------------------
# Text limits are those that validation applies to rows, so every valid row loads.

COUNTRIES = TableSpec(
    "countries", (("country_id", "bigint"), ("country_name", "string")),
    primary_key=("country_id",), unique=(("country_name",),), not_null=("country_id",))
BRANDS_A = TableSpec(
    "brands", (("brand_id", "bigint"), ("brand_name", "string"), ("country_id", "bigint")),
    primary_key=("brand_id",), unique=(("brand_name",),), not_null=("brand_id", "brand_name"),
    foreign_keys=(ForeignKey(("country_id",), "countries", ("country_id",)),))
MODELS_A = TableSpec(
    "models", (("model_id", "bigint"), ("model_name", "string"), ("brand_id", "bigint"),
               ("gasoline_consumption", "decimal(18,2)")),
    primary_key=("model_id",), not_null=("model_id", "model_name", "brand_id"),
    foreign_keys=(ForeignKey(("brand_id",), "brands", ("brand_id",)),))
COLORS = TableSpec(
    "colors", (("color_id", "bigint"), ("color_name", "string")),
    primary_key=("color_id",), unique=(("color_name",),), not_null=("color_id", "color_name"),
    max_length={"color_name": feed_plan.MAX_COLOUR})
CUSTOMERS = TableSpec(
    "customers", (("customer_id", "bigint"), ("person_name", "string"), ("phone", "string")),
    primary_key=("customer_id",), not_null=("customer_id", "person_name", "phone"),
    max_length={"person_name": feed_plan.MAX_PERSON_NAME, "phone": feed_plan.MAX_PHONE})
SALES_A = TableSpec(
    "sales", (("sale_id", "bigint"), ("model_id", "bigint"), ("color_id", "bigint"),
              ("customer_id", "bigint"), ("price", "decimal(18,2)"), ("sale_date", "date"),
              ("discount", "decimal(10,2)")),
    primary_key=("sale_id",),
    not_null=("sale_id", "model_id", "color_id", "customer_id", "price", "sale_date"),
    foreign_keys=(ForeignKey(("model_id",), "models", ("model_id",)),
                  ForeignKey(("color_id",), "colors", ("color_id",)),
                  ForeignKey(("customer_id",), "customers", ("customer_id",))))

BRANDS_B = TableSpec(
    "brands", (("brand_id", "bigint"), ("brand_name", "string"), ("origin", "string")),
    primary_key=("brand_id",), unique=(("brand_name",),), not_null=("brand_id", "brand_name"),
    max_length={"brand_name": feed_plan.MAX_BRAND_MODEL})
CARS_B = TableSpec(
    "cars", (("car_id", "bigint"), ("brand_id", "bigint"),
             ("gasoline_consumption", "decimal(18,2)"), ("price", "decimal(18,2)")),
    primary_key=("car_id",), not_null=("car_id", "brand_id", "price"),
    foreign_keys=(ForeignKey(("brand_id",), "brands", ("brand_id",)),))
SALES_B = TableSpec(
    "sales", (("sale_id", "bigint"), ("car_id", "bigint"), ("customer_id", "bigint"),
              ("sale_date", "date"), ("discount", "decimal(10,2)")),
    primary_key=("sale_id",), not_null=("sale_id", "car_id", "customer_id", "sale_date"),
    foreign_keys=(ForeignKey(("car_id",), "cars", ("car_id",)),
                  ForeignKey(("customer_id",), "customers", ("customer_id",))))
CAR_COLORS_B = TableSpec(
    "car_colors", (("car_id", "bigint"), ("color_id", "bigint")),
    primary_key=("car_id", "color_id"), not_null=("car_id", "color_id"),
    foreign_keys=(ForeignKey(("car_id",), "cars", ("car_id",)),
                  ForeignKey(("color_id",), "colors", ("color_id",))))

QUARANTINE_COLUMNS = ["id", "rule"]

# Columns of a valid row that the models read.
_BASE_COLUMNS = ["id", "brand_a", "model_a", "brand_model_b", "color_name",
                 "gasoline_consumption", "price", "date", "person_name", "phone",
                 "discount", "brand_origin"]


def valid_base(current: DataFrame) -> DataFrame:
    """Valid current rows with the parsed description, as the models read them."""
    return feed_plan.with_parsed_auto(feed_plan.valid_rows(current)).select(*_BASE_COLUMNS)


def judged_rows(current: DataFrame) -> DataFrame:
    """All current rows with the columns of :func:`valid_base` and the names of the rules they break."""
    return feed_plan.with_parsed_auto(current).select(*_BASE_COLUMNS, feed_plan.broken_rules().alias("broken_rules"))


def stored_base(current: DataFrame) -> DataFrame:
    """:func:`valid_base`, parsed once and stored for the many steps of a model that read parts of it."""
    return materialize(valid_base(current), "valid_rows")


def origin_status(base: DataFrame, brand_col: str) -> DataFrame:
    """Per brand: its origin and whether it has two different origins.

    Only distinct pairs reach min/max, which sort their input for texts, so a
    brand holding a large share of the rows costs no more than any other.
    """
    # The test on the count keeps the optimizer from joining both aggregations into one.
    pairs = base.groupBy(brand_col, "brand_origin").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 0")
    return (pairs.groupBy(F.col(brand_col).alias("brand_name"))
                .agg(F.min("brand_origin").alias("_lo"), F.max("brand_origin").alias("_hi"))
                .select("brand_name", F.col("_lo").alias("origin"),
                        (F.col("_lo") != F.col("_hi")).alias("conflict")))


def keyed_dimension(members: DataFrame, key: str) -> DataFrame:
    """``members`` with a dense key, written once."""
    return materialize(assign_dense_keys(members, key), f"dimension_{key}")


class _Model:
    """Shared pieces: the valid base rows, brand status and shared dimensions."""

    brand_col = "brand_a"

    def __init__(self, base: DataFrame):
        self.base = base

    @cached_property
    def status(self) -> DataFrame:
        return materialize(origin_status(self.base, self.brand_col), "brand_status")

    @cached_property
    def loadable_brands(self) -> DataFrame:
        return self.status.where(~F.coalesce("conflict", F.lit(False))).select("brand_name", "origin")

    @cached_property
    def loaded(self) -> DataFrame:
        """Valid rows of brands with a single-valued origin, with that origin."""
        return self.base.join(self.loadable_brands.withColumnRenamed("brand_name", self.brand_col),
                              self.brand_col)

    def quarantine(self, violations: DataFrame) -> DataFrame:
        """Rule violations plus valid rows of brands with conflicting origins."""
        conflicted = self.status.where(F.col("conflict")).select("brand_name")
        held = (self.base.join(conflicted.withColumnRenamed("brand_name", self.brand_col),
                               self.brand_col, "left_semi")
                    .select("id", F.lit("brand_origin_conflict").alias("rule")))
        return violations.select(*QUARANTINE_COLUMNS).unionByName(held)

    @cached_property
    def colors(self) -> DataFrame:
        return keyed_dimension(self.base.select("color_name").distinct(), "color_id")

    @cached_property
    def customers(self) -> DataFrame:
        return keyed_dimension(self.base.select("person_name", "phone").distinct(),
                                 "customer_id")


class SnowflakeModel(_Model):
    """countries, brands, models, colors, customers and sales."""

    brand_col = "brand_a"

    @cached_property
    def countries(self) -> DataFrame:
        origins = self.loadable_brands.select(F.col("origin").alias("country_name")).distinct()
        return keyed_dimension(origins, "country_id")

    @cached_property
    def brands(self) -> DataFrame:
        named = keyed_dimension(self.loadable_brands, "brand_id")
        countries = self.countries
        return materialize(named.join(countries, named["origin"] == countries["country_name"], "left")
                           .select("brand_id", "brand_name", "country_id"), "dimension_brands")

    @cached_property
    def models(self) -> DataFrame:
        grain = (self.loaded.select(F.col("model_a").alias("model_name"),
                                    F.col("brand_a").alias("brand_name"),
                                    "gasoline_consumption").distinct())
        keyed = keyed_dimension(grain, "model_id")
        brands = self.brands.select("brand_id", "brand_name")
        return materialize(keyed.join(brands, "brand_name").select(
            "model_id", "model_name", "brand_id", "gasoline_consumption"), "dimension_models")

    @cached_property
    def model_lookup(self) -> DataFrame:
        brands = self.brands.select("brand_id", "brand_name")
        return self.models.join(brands, "brand_id").select(
            "model_id", "model_name", "brand_name", "gasoline_consumption")

    @cached_property
    def sales(self) -> DataFrame:
        models = self.model_lookup.select(
            "model_id", F.col("model_name").alias("_model"), F.col("brand_name").alias("_brand"),
            F.col("gasoline_consumption").alias("_consumption"))
        with_model = self.loaded.join(
            lookup_side(models),
            (F.col("model_a") == F.col("_model")) & (F.col("brand_a") == F.col("_brand"))
            & F.col("gasoline_consumption").eqNullSafe(F.col("_consumption")),
            "left")
        facts = (with_model.join(self.colors, "color_name", "left")
                           .join(lookup_side(self.customers), ["person_name", "phone"], "left"))
        return materialize(facts.select(
            F.col("id").alias("sale_id"), "model_id", "color_id", "customer_id",
            "price", F.col("date").alias("sale_date"),
            money.percent_to_fraction("discount").alias("discount")), "facts")

    @property
    def natural_sales(self) -> DataFrame:
        """The fact's natural values, straight from the loaded rows."""
        return self.loaded.select(
            F.col("id").alias("sale_id"), F.col("brand_a").alias("brand_name"),
            F.col("model_a").alias("model_name"), "gasoline_consumption", "color_name",
            "person_name", "phone", "price", F.col("date").alias("sale_date"),
            money.percent_to_fraction("discount").alias("discount"))

    @property
    def natural_models(self) -> DataFrame:
        return self.loaded.select(F.col("model_a").alias("model_name"),
                                  F.col("brand_a").alias("brand_name"),
                                  "gasoline_consumption").distinct()

    @property
    def natural_brands(self) -> DataFrame:
        return self.loadable_brands.select("brand_name", F.col("origin").alias("country_name"))

    def tables(self) -> list[tuple[str, DataFrame, TableSpec]]:
        """Tables in write order: every parent before its children."""
        return [("countries", self.countries, COUNTRIES), ("brands", self.brands, BRANDS_A),
                ("models", self.models, MODELS_A), ("colors", self.colors, COLORS),
                ("customers", self.customers, CUSTOMERS), ("sales", self.sales, SALES_A)]


def show_sales_a(sales: DataFrame, models: DataFrame, brands: DataFrame, colors: DataFrame,
                 customers: DataFrame) -> DataFrame:
    """The snowflake fact joined back to its dimensions' natural values.

    Buyers, the largest dimension, come first, while a sale is only numbers.
    """
    return (sales.join(lookup_side(customers), "customer_id")
                 .join(lookup_side(models), "model_id")
                 .join(lookup_side(brands.select("brand_id", "brand_name")), "brand_id")
                 .join(lookup_side(colors), "color_id")
                 .select("sale_id", "brand_name", "model_name", "gasoline_consumption",
                         "color_name", "person_name", "phone", "price", "sale_date", "discount"))


class PricedCarModel(_Model):
    """brands, cars, colors, customers, sales and car_colors."""

    brand_col = "brand_model_b"

    @cached_property
    def brands(self) -> DataFrame:
        return keyed_dimension(self.loadable_brands, "brand_id").select(
            "brand_id", "brand_name", "origin")

    @cached_property
    def cars(self) -> DataFrame:
        grain = self.loaded.select(F.col("brand_model_b").alias("brand_name"),
                                   "gasoline_consumption", "price").distinct()
        keyed = keyed_dimension(grain, "car_id")
        brands = self.brands.select("brand_id", "brand_name")
        return materialize(keyed.join(brands, "brand_name").select(
            "car_id", "brand_id", "gasoline_consumption", "price"), "dimension_cars")

    @cached_property
    def car_lookup(self) -> DataFrame:
        brands = self.brands.select("brand_id", "brand_name")
        return self.cars.join(brands, "brand_id").select(
            "car_id", "brand_name", "gasoline_consumption", "price")

    @cached_property
    def resolved(self) -> DataFrame:
        """Loaded rows with their car, colour and customer keys."""
        cars = self.car_lookup.select(
            "car_id", F.col("brand_name").alias("_brand"),
            F.col("gasoline_consumption").alias("_consumption"), F.col("price").alias("_price"))
        with_car = self.loaded.join(
            lookup_side(cars),
            (F.col("brand_model_b") == F.col("_brand"))
            & F.col("gasoline_consumption").eqNullSafe(F.col("_consumption"))
            & (F.col("price") == F.col("_price")),
            "left")
        return materialize(with_car.join(self.colors, "color_name", "left")
                           .join(lookup_side(self.customers), ["person_name", "phone"], "left")
                           .select("id", "car_id", "color_id", "customer_id", "date", "discount"), "facts")

    @cached_property
    def sales(self) -> DataFrame:
        return self.resolved.select(
            F.col("id").alias("sale_id"), "car_id", "customer_id",
            F.col("date").alias("sale_date"), money.round_2dp("discount").alias("discount"))

    @cached_property
    def car_colors(self) -> DataFrame:
        return self.resolved.select("car_id", "color_id").distinct()

    @property
    def natural_sales(self) -> DataFrame:
        return self.loaded.select(
            F.col("id").alias("sale_id"), F.col("brand_model_b").alias("brand_name"),
            "gasoline_consumption", "price", "person_name", "phone",
            F.col("date").alias("sale_date"), money.round_2dp("discount").alias("discount"))

    @property
    def natural_cars(self) -> DataFrame:
        """Distinct cars with their brand's origin."""
        return self.loaded.select(F.col("brand_model_b").alias("brand_name"), "origin",
                                  "gasoline_consumption", "price").distinct()

    @property
    def natural_car_colors(self) -> DataFrame:
        return self.loaded.select(F.col("brand_model_b").alias("brand_name"),
                                  "gasoline_consumption", "price", "color_name").distinct()

    def tables(self) -> list[tuple[str, DataFrame, TableSpec]]:
        return [("brands", self.brands, BRANDS_B), ("cars", self.cars, CARS_B),
                ("colors", self.colors, COLORS), ("customers", self.customers, CUSTOMERS),
                ("sales", self.sales, SALES_B), ("car_colors", self.car_colors, CAR_COLORS_B)]


def show_sales_b(sales: DataFrame, cars: DataFrame, brands: DataFrame,
                 customers: DataFrame) -> DataFrame:
    """The priced-car fact joined back to car and customer natural values."""
    return (sales.join(lookup_side(cars), "car_id")
                 .join(lookup_side(customers), "customer_id")
                 .join(lookup_side(brands.select("brand_id", "brand_name")), "brand_id")
                 .select("sale_id", "brand_name", "gasoline_consumption", "price",
                         "person_name", "phone", "sale_date", "discount"))


def show_car_colors(car_colors: DataFrame, cars: DataFrame, brands: DataFrame,
                    colors: DataFrame) -> DataFrame:
    """The bridge with the car's natural values and the colour name."""
    car_names = cars.join(brands.select("brand_id", "brand_name"), "brand_id")
    return (car_colors.join(car_names, "car_id")
                      .join(colors, "color_id")
                      .select("brand_name", "gasoline_consumption", "price", "color_name"))


# -- building and publishing ---------------------------------------------------

def check_model(tables: list[tuple[str, DataFrame, TableSpec]]) -> None:
    """Check every table against its spec and parents; raise on any violation.

    All checks of all tables form one union, so they run as one job.
    """
    frames = {name: df for name, df, _ in tables}
    assert_no_violations(reduce(DataFrame.unionByName, [check_table(df, spec, frames) for _, df, spec in tables]))


def in_date_ranges(facts: DataFrame) -> DataFrame:
    """Facts sorted into ranges of sale dates, one for each file written.

    Parquet keeps each file's smallest and largest date, so a filter on a year
    or month skips the other files.  The sale id splits a date with very many
    sales over several ranges.
    """
    order = ["sale_date", "sale_id"]
    return facts.repartitionByRange(*order).sortWithinPartitions(*order)


def write_checked(warehouse: Warehouse, namespace: str, version: str,
                  tables: list[tuple[str, DataFrame, TableSpec]]) -> dict[str, int]:
    """Write the tables of a version that readers don't see yet; rows per table.

    NULLs and long texts are counted during the write, repeated keys and
    references without a parent over the written tables in one job.  Any
    violation raises, and the version stays unseen.
    """
    rows, written = {}, {}
    for name, df, spec in tables:
        df = spec.conform(df)
        counted, seen = count_while_writing(in_date_ranges(df) if "sale_date" in df.columns else df, spec)
        written[name] = warehouse.spark.read.schema(df.schema).parquet(
            warehouse.write_table(counted, namespace, version, name))
        assert_rows_valid(name, seen.get)
        rows[name] = seen.get["rows"]
    checks = [check for name, _, spec in tables for check in check_keys(written[name], spec, written)]
    assert_no_violations(reduce(DataFrame.unionByName, checks))
    return rows


def build_and_publish(model: _Model, warehouse: Warehouse, namespace: str,
                      violations: DataFrame) -> tuple[str, DataFrame]:
    """Write quarantine and tables (parents first), check them and switch readers to them.

    Returns the committed version and a (table_name, row_count) DataFrame.
    """
    tables = model.tables()
    version = new_version()
    warehouse.write_table(model.quarantine(violations), namespace, version, "quarantine")
    rows = write_checked(warehouse, namespace, version, tables)
    warehouse.commit(namespace, version, [*rows, "quarantine"], {n: s for n, _, s in tables})
    return version, warehouse.spark.createDataFrame(list(rows.items()), "table_name string, row_count bigint")
