"""Seven made-up sales covering a multi-word model, missing consumption and
origin, a repeat buyer, both ends of 2022 and a rounding tie.  Discounts are
percents.  Names and phone numbers are invented for the tests."""

import datetime as dt
from decimal import Decimal

from forecourt.sources.tables import FEED_SCHEMA

D = Decimal
T0 = dt.datetime(2023, 6, 1, 12, 0, 0)

ROWS = [
    (1, "Alfa City, red", D("6.5"), D("9000.00"), dt.date(2021, 12, 31), "Ann Lee", "+1-555-0101", D("10"), "Italy"),
    (2, "Alfa City, blue", D("6.5"), D("10000.00"), dt.date(2022, 1, 1), "Bo Kim", "+44-555-0102", D("0"), "Italy"),
    (3, "Alfa Grand Tour, red", D("9.0"), D("20000.01"), dt.date(2022, 1, 15), "Ann Lee", "+1-555-0101", D("0"), "Italy"),
    (4, "Volt Model E, white", None, D("40000.00"), dt.date(2022, 2, 10), "Cy Roe", "001-555-0103", D("20"), "USA"),
    (5, "Volt Model E, red", None, D("47500.00"), dt.date(2022, 12, 31), "Bo Kim", "+44-555-0102", D("5"), "USA"),
    (6, "Nomad X1, blue", D("11.2"), D("30000.00"), dt.date(2023, 1, 1), "Di Fox", "+1-555-0104", D("25"), None),
    (7, "Alfa City, red", D("6.5"), D("9500.00"), dt.date(2022, 2, 20), "Ann Lee", "+1-555-0101", D("5"), "Italy"),
]


def feed(spark, rows=ROWS):
    with_time = [r + (T0 + dt.timedelta(minutes=i),) for i, r in enumerate(rows)]
    return spark.createDataFrame(with_time, FEED_SCHEMA)
