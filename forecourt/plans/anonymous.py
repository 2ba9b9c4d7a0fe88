"""Sales figures for outsiders, none of which rests on only a few buyers.

Sales are grouped as finely as possible.  A group with too few buyers is not
published; its sales lose their most telling value and are grouped again,
together with the others that lost it, until they have company enough or
nothing is left to take away.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions import money, text
from forecourt.operators.materialize import materialize
from forecourt.plans.customers import phone_countries

# From what every figure keeps to what it loses first.
DETAIL = {"brand": "string", "year": "int", "country": "string", "model": "string", "month": "int", "colour": "string"}
MOST_WITHHELD = 4


def described_sales(sales: DataFrame, dial_codes: DataFrame) -> DataFrame:
    """Each valid sale's ``DETAIL``, buyer and price."""
    sales = materialize(sales.select("brand", "year", "phone", "model", "date", "color_name", "price"), "sales")
    colours = sales.select("color_name").distinct().select("color_name", text.nfc_lower("color_name").alias("colour"))
    countries = phone_countries(sales, dial_codes).select("phone", F.col("country_name").alias("country"))
    return (sales.join(colours, "color_name").join(countries, "phone", "left")
                 .select("brand", "year", "country", "model", F.month("date").alias("month"), "colour",
                         text.phone_key("phone").alias("buyer"), "price"))


def anonymous_figures(sales: DataFrame, least_buyers: int) -> DataFrame:
    """Groups of at least ``least_buyers`` distinct buyers, each sale in at most one.

    ``sales`` has the columns of ``DETAIL`` (nulls are values like any other),
    ``buyer`` and ``price``.  ``withheld`` says how many values a group lost.
    Sales are summed per group and buyer first, so a group with very many
    sales costs no more than its buyers.
    """
    rest = sales.select(*DETAIL, "buyer", F.lit(1).alias("n"), money.price_cents("price").alias("cents"))
    published = []
    for withheld in range(MOST_WITHHELD + 1):
        kept = list(DETAIL)[:len(DETAIL) - withheld]
        per_buyer = materialize(rest.groupBy(*kept, "buyer").agg(F.sum("n").alias("n"), F.sum("cents").alias("cents")), "buyers")
        groups = materialize(per_buyer.groupBy(*kept).agg(F.count("buyer").alias("buyers"), F.sum("n").alias("sales"),
                                                          F.sum("cents").alias("cents")), "groups")
        published.append(groups.where(F.col("buyers") >= least_buyers).select(
            F.lit(withheld).alias("withheld"),
            *[(F.col(c) if c in kept else F.lit(None)).cast(t).alias(c) for c, t in DETAIL.items()], "sales",
            money.cents_to_amount(money.round_div(F.col("cents"), F.col("sales"))).alias("avg_price")))
        small = groups.where(F.col("buyers") < least_buyers).select(*[F.col(c).alias(f"small_{c}") for c in kept])
        rest = per_buyer.join(small, [F.col(c).eqNullSafe(F.col(f"small_{c}")) for c in kept], "left_semi")
    return reduce(DataFrame.unionByName, published)
