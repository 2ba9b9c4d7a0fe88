"""From the raw feed to current, validated and parsed sale rows.

The feed repeats records (sent twice) and corrects them (same sale id, later
``loaded_at``).  Every downstream job starts from the *current* rows - the
latest version of each sale id - and most from the *valid* ones, i.e. those
that break none of the model's rules.  Rules are evaluated row by row as
column expressions, so validation adds no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions import money, text
from forecourt.operators.latest import latest_of_few_repeats
from forecourt.sources.tables import FEED_COLUMNS, RECORD_COLUMNS

# Limits of the normalised model's text columns, in characters.
MAX_PERSON_NAME = 100
MAX_PHONE = 50
MAX_COLOUR = 30
MAX_BRAND_MODEL = 50
# Stored discounts are numeric(10,2): the rounded value must stay below 1e8.
DISCOUNT_LIMIT = 100000000


def current_rows(feed: DataFrame) -> DataFrame:
    """Per sale id, the row with the latest ``loaded_at``."""
    return latest_of_few_repeats(feed, "id", "loaded_at")


def rows_as_of(feed: DataFrame, as_of) -> DataFrame:
    """Current rows as they stood at ``as_of`` (arrivals after it ignored)."""
    return current_rows(feed.where(F.col("loaded_at") <= F.lit(as_of).cast("timestamp")))


def rules() -> dict[str, Column]:
    """Each validation rule as a condition that is true when it is broken."""
    auto = F.col("auto")
    return {
        "missing_auto": auto.isNull(),
        "missing_price": F.col("price").isNull(),
        "missing_date": F.col("date").isNull(),
        "missing_person_name": F.col("person_name").isNull(),
        "missing_phone": F.col("phone").isNull(),
        "no_colour": auto.isNotNull() & ~auto.contains(","),
        "long_person_name": F.length("person_name") > MAX_PERSON_NAME,
        "long_phone": F.length("phone") > MAX_PHONE,
        "long_colour": F.length(text.colour_name(auto)) > MAX_COLOUR,
        "long_brand_model": F.length(text.brand_with_model(auto)) > MAX_BRAND_MODEL,
        "discount_overflow": F.abs(F.round(F.col("discount"), 2)) >= F.lit(DISCOUNT_LIMIT),
    }


def _broken(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def broken_rules() -> Column:
    """The names of the rules a row breaks, as an array."""
    return F.array_compact(F.array(*[F.when(_broken(c), F.lit(n)) for n, c in rules().items()]))


def violations(current: DataFrame) -> DataFrame:
    """One row per (id, rule) broken by a current row."""
    return current.select("id", F.explode(broken_rules()).alias("rule"))


def is_valid() -> Column:
    """True for a row that breaks no rule."""
    return ~reduce(lambda a, b: a | b, [_broken(c) for c in rules().values()])


def valid_rows(current: DataFrame) -> DataFrame:
    """Current rows that break no rule."""
    return current.where(is_valid())


def with_parsed_auto(df: DataFrame) -> DataFrame:
    """Add the description's parts as both models read them."""
    auto = F.col("auto")
    return df.select(
        "*",
        text.brand_first_word(auto).alias("brand_a"),
        text.model_words(auto).alias("model_a"),
        text.brand_with_model(auto).alias("brand_model_b"),
        text.colour_raw(auto).alias("color_raw"),
        text.colour_name(auto).alias("color_name"),
    )


def parse_auto(current: DataFrame) -> DataFrame:
    """Brand, model, brand-with-model and colour of every current description."""
    return (with_parsed_auto(current.where(F.col("auto").isNotNull()).select("id", "auto"))
            .select("id", "brand_a", "model_a", "brand_model_b", "color_raw", "color_name"))


def sales(feed: DataFrame) -> DataFrame:
    """Valid current sales with the fields most reports use.

    ``brand`` is the first word of the description and ``model`` the text
    before its comma; ``net`` is the exact discounted price (null with a
    null discount).
    """
    valid = with_parsed_auto(valid_rows(current_rows(feed)))
    return valid.select(
        *FEED_COLUMNS, "brand_a", "model_a", "brand_model_b", "color_name",
        F.col("brand_a").alias("brand"),
        F.col("brand_model_b").alias("model"),
        money.net_price("price", "discount").alias("net"),
        F.year("date").alias("year"),
    )


# Columns compared between versions of one sale id.
VERSIONED_COLUMNS = [c for c in RECORD_COLUMNS if c != "id"]


def duplicate_ids(feed: DataFrame) -> DataFrame:
    """Sale ids delivered more than once, and which columns changed.

    One aggregation over the whole feed; min/max per column decide whether
    versions differ, and a NULL next to a value counts as a difference.
    """
    aggs = [F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("loaded_at").alias("versions"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at")]
    for c in VERSIONED_COLUMNS:
        aggs += [F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}"),
                 F.count(c).alias(f"_n_{c}")]
    grouped = feed.groupBy("id").agg(*aggs).where(F.col("row_count") >= 2)
    changed = [F.when((F.col(f"_lo_{c}") != F.col(f"_hi_{c}"))
                      | ((F.col(f"_n_{c}") > 0) & (F.col(f"_n_{c}") < F.col("row_count"))),
                      F.lit(c)) for c in sorted(VERSIONED_COLUMNS)]
    return grouped.select(
        "id", "row_count", F.col("versions").cast("long").alias("versions"),
        "first_loaded_at", "last_loaded_at",
        F.array_compact(F.array(*changed)).alias("changed_columns"))


def brand_origin_conflicts(current: DataFrame) -> DataFrame:
    """Brands (first word) with two origins, or one origin and some NULLs."""
    rows = current.where(F.col("auto").isNotNull()).select(
        text.brand_first_word("auto").alias("brand_name"), "brand_origin")
    per_brand = rows.groupBy("brand_name").agg(
        F.array_sort(F.collect_set("brand_origin")).alias("origins"),
        F.count_if(F.col("brand_origin").isNull()).alias("null_rows"),
        F.count(F.lit(1)).alias("rows"))
    return per_brand.where((F.size("origins") >= 2)
                           | ((F.size("origins") == 1) & (F.col("null_rows") > 0)))


def quarantine_summary(current: DataFrame) -> DataFrame:
    """Per validation rule and sale month: rows held back and their share.

    ``month`` is the first day of the sale month (NULL for rows without a
    date); ``share`` divides by all current rows of that month.  A row that
    breaks two rules counts once under each.
    """
    month = F.trunc("date", "month").alias("month")
    totals = current.groupBy(month).agg(F.count(F.lit(1)).alias("_rows"))
    held = (current.select(month, F.explode(broken_rules()).alias("rule"))
                   .groupBy("rule", "month").agg(F.count(F.lit(1)).alias("held")))
    return (held.join(totals, held["month"].eqNullSafe(totals["month"]))
                .select("rule", held["month"], "held",
                        (F.col("held") / F.col("_rows")).alias("share")))
