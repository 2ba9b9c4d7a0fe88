import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from forecourt.functions import money, text


def _half_up(x: Decimal, places: str = "1") -> Decimal:
    return x.quantize(Decimal(places), rounding=ROUND_HALF_UP)


def test_round_div_matches_decimal(spark):
    rng = random.Random(3)
    pairs = [(rng.randint(-10**25, 10**25), rng.randint(1, 10**12)) for _ in range(300)]
    pairs += [(5, 2), (-5, 2), (15, 10), (-15, 10), (14, 10), (0, 7), (1, 3), (2, 3)]
    df = spark.createDataFrame([(str(a), str(b)) for a, b in pairs], "a string, b string")
    out = df.select(money.round_div(F.col("a").cast("decimal(38,0)"), F.col("b").cast("decimal(38,0)"))
                    .alias("q")).collect()
    for (a, b), row in zip(pairs, out):
        assert Decimal(row["q"]) == _half_up(Decimal(a) / Decimal(b)), (a, b)


def test_mean_rounds_once(spark):
    # 10,000 values of 0.01 among 20,001: the exact mean 0.00499975 rounds to 0.00.
    rows = [(Decimal("0.01"),)] * 10000 + [(Decimal("0.00"),)] * 10001
    df = spark.createDataFrame(rows, "x decimal(18,2)")
    assert df.agg(money.mean_2dp("x")).first()[0] == Decimal("0.00")


def test_mean_of_nulls_is_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "x decimal(18,2)")
    assert df.agg(money.mean_2dp("x")).first()[0] is None


def test_net_price_is_exact(spark):
    rows = [(Decimal("0.01"), Decimal("0.000001")), (Decimal("99999.99"), Decimal("33.333333")),
            (Decimal("100.00"), Decimal("100")), (Decimal("50.00"), None)]
    df = spark.createDataFrame(rows, "p decimal(18,2), d decimal(18,6)")
    got = [r[0] for r in df.select(money.net_price("p", "d")).collect()]
    for (p, d), g in zip(rows, got):
        if d is None:
            assert g is None
        else:
            assert Decimal(g) == p * (100 - d) / 100


def test_mean_net_matches_decimal(spark):
    rng = random.Random(5)
    rows = [(Decimal(rng.randint(100, 10**7)) / 100, Decimal(rng.randint(0, 40 * 10**6)) / 10**6)
            for _ in range(500)]
    df = spark.createDataFrame(rows, "p decimal(18,2), d decimal(18,6)")
    exact = sum(p * (100 - d) / 100 for p, d in rows) / len(rows)
    assert df.agg(money.mean_net_2dp("p", "d")).first()[0] == _half_up(exact, "0.01")


def test_fraction_rounds_half_up(spark):
    df = spark.createDataFrame([(Decimal("12.5"),), (Decimal("-12.5"),), (Decimal("7.4999"),)],
                               "d decimal(18,6)")
    got = [r[0] for r in df.select(money.percent_to_fraction("d")).collect()]
    assert got == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.07")]


def test_description_parts(spark):
    rows = [("Alfa Grand Tour, red",), ("Nomad X1",), ("Volt Model E,  white ",), ("Nord Volt Pulse, Red, special edition",),
            ("Solo",), ("Kelto  Drift GT,red",)]
    df = spark.createDataFrame(rows, "auto string")
    got = df.select(text.brand_first_word("auto"), text.model_words("auto"), text.brand_with_model("auto"),
                    text.colour_raw("auto"), text.colour_name("auto")).collect()
    assert tuple(got[0]) == ("Alfa", "Grand Tour", "Alfa Grand Tour", " red", "red")
    assert tuple(got[1]) == ("Nomad", "Nomad X1", "Nomad X1", "", "")
    assert tuple(got[2]) == ("Volt", "Model E", "Volt Model E", "  white ", "white")
    assert tuple(got[3]) == ("Nord", "Volt Pulse", "Nord Volt Pulse", " Red", "Red")
    assert tuple(got[4]) == ("Solo", "Solo", "Solo", "", "")
    assert tuple(got[5]) == ("Kelto", "Drift GT", "Kelto  Drift GT", "red", "red")


def test_phone_key(spark):
    # Phone numbers made up for the test.
    cases = {
        "+1-555-0101": "+15550101",
        "001-555-0101": "+15550101",
        " +7 (916) 123-45-67 ": "+79161234567",
        "8-916-123-45-67": "+79161234567",
        "8 916 123 45 6": "8 916 123 45 6",
        "555-0101": "555-0101",
        "0044 20 7946 0000": "+442079460000",
    }
    df = spark.createDataFrame([(k,) for k in cases], "phone string")
    got = {r[0]: r[1] for r in df.select("phone", text.phone_key("phone")).collect()}
    assert got == cases


def test_unicode_folding(spark):
    # 'crème' written with a combining accent, and with the composed letter.
    df = spark.createDataFrame([("Crème",), ("crème",), ("  Anna   MARIA ",)], "s string")
    got = [r[0] for r in df.select(text.nfc_lower("s")).collect()]
    assert got[0] == got[1] == "crème"
    assert df.select(text.name_fold("s")).collect()[2][0] == "anna maria"
