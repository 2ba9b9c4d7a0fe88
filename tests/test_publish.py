"""Archive reruns, the all-reports entry point and versioned publishing."""

import duckdb
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from forecourt.operators.integrity import IntegrityError
from forecourt.plans import marts
from forecourt.plans import feed as feed_plan
from forecourt.session import new_run_dir
from forecourt.sources.tables import read_feed
from forecourt.sources.warehouse import Warehouse, read_if_present
from tests import golden


def test_every_valid_row_loads_whatever_its_texts(spark):
    rows = [list(r) for r in golden.ROWS]
    rows[5][8] = "An origin of more than fifty characters, as a dealer once typed it"
    rows[4][1] = "Volt " + "m" * 40 + ",pale sky blue"
    rows[3][1] = "b" * 50 + ", white"
    rows[3][8] = None
    feed = golden.feed(spark, [tuple(r) for r in rows])
    base = marts.valid_base(feed_plan.current_rows(feed)).checkpoint(eager=True)
    for name, model in (("a", marts.SnowflakeModel(base)), ("b", marts.PricedCarModel(base))):
        wh = Warehouse(spark, new_run_dir(spark, "wh-test"))
        _, counts = marts.build_and_publish(model, wh, f"long_texts_{name}", feed_plan.violations(feed))
        assert {r["table_name"]: r["row_count"] for r in counts.collect()}["sales"] == len(rows)


def test_only_a_missing_path_means_nothing_was_written_yet(spark, tmp_path):
    assert read_if_present(spark.read, str(tmp_path / "none")) is None
    (tmp_path / "empty").mkdir()
    with pytest.raises(AnalysisException):
        read_if_present(spark.read, str(tmp_path / "empty"))


def test_failed_version_stays_invisible(spark):
    wh = Warehouse(spark, new_run_dir(spark, "wh-test"))
    v1 = wh.publish("ns", [("t", spark.range(3), None)])
    wh.write_table(spark.range(10), "ns", "unfinished", "t")
    assert wh.current_version("ns") == v1
    assert wh.read("ns", "t").count() == 3
    wh.publish("ns", [("u", spark.range(2), None)], carry_over=["t"])
    assert wh.read("ns", "t").count() == 3 and wh.read("ns", "u").count() == 2


def test_facts_of_a_year_lie_in_few_files(spark, sf0001):
    base = marts.stored_base(feed_plan.current_rows(read_feed(spark, sf0001)))
    wh = Warehouse(spark, new_run_dir(spark, "wh-test"))
    # So few rows would otherwise fit one file.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        marts.build_and_publish(marts.SnowflakeModel(base), wh, "by_date", feed_plan.violations(base.limit(0).selectExpr("*", "'' auto")))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = (wh.read("by_date", "sales").groupBy("_metadata.file_path")
               .agg(F.min("sale_date").alias("low"), F.max("sale_date").alias("high")).collect())
    with_2022 = [f for f in files if f["low"].year <= 2022 <= f["high"].year]
    assert len(files) == 8 and 0 < len(with_2022) <= 4


@pytest.mark.parametrize("row, seen", [((1, None), "not_null color_name"), ((None, "red"), "not_null color_id"),
                                       ((1, "r" * 31), "max_length color_name"), ((2, "blue"), "primary_key_repeated")])
def test_tables_that_break_a_rule_are_not_published(spark, row, seen):
    colors = spark.createDataFrame([(2, "grey"), (3, "red   " + " " * 40), row], "color_id long, color_name string")
    wh = Warehouse(spark, new_run_dir(spark, "wh-test"))
    with pytest.raises(IntegrityError, match=seen):
        marts.write_checked(wh, "broken", "v", [("colors", colors, marts.COLORS)])
    assert wh.current_version("broken") is None


def test_rows_are_counted_while_a_table_is_written(spark):
    wh = Warehouse(spark, new_run_dir(spark, "wh-test"))
    for n in (0, 5):
        colors = spark.range(n).select(F.col("id").alias("color_id"), F.col("id").cast("string").alias("color_name"))
        assert marts.write_checked(wh, "counted", f"v{n}", [("colors", colors, marts.COLORS)]) == {"colors": n}
