"""Removal requests against a brute-force, one-request-at-a-time simulation."""

import datetime as dt
from decimal import Decimal

from forecourt.plans import catalog

D = Decimal
T = dt.datetime(2024, 1, 1)

CARS = [(1, "Alfa City", D("6.5"), D("9000.00")), (2, "Alfa City", None, D("9000.00")),
        (3, "Volt Model E", None, D("40000.00")), (4, "Nomad X1", D("11.2"), D("30000.00"))]
COLORS = [(1, "red"), (2, "blue"), (3, "Red")]
BRIDGE = [(1, 1), (1, 2), (2, 1), (3, 3), (4, 2), (4, 1)]
SALES = [(1,), (2,)]
# (removal_id, minutes after T, kind, car_name, consumption, price, colour)
REQUESTS = [
    (10, 1, "colour", None, None, None, "red"),
    (11, 2, "colour", None, None, None, "red"),
    (12, 2, "colour", None, None, None, "teal"),
    (13, 3, "car", "Alfa City", D("6.5"), D("9000.00"), None),
    (14, 4, "car", "Nomad X1", D("11.2"), D("30000.00"), None),
    (15, 5, "car", "Nomad X1", D("11.2"), D("30000.00"), None),
    (16, 0, "car", "Volt Model E", None, D("40000.00"), None),
    (17, 6, "colour", None, None, None, "RED"),
    (9, 2, "colour", None, None, None, "blue"),
]


def simulate():
    cars = {c[0]: c for c in CARS}
    colors = {c[1]: c[0] for c in COLORS}
    bridge = set(BRIDGE)
    sold = {s[0] for s in SALES}
    out = {}
    for rid, minutes, kind, name, gc, price, colour in sorted(REQUESTS, key=lambda r: (r[1], r[0])):
        if kind == "colour":
            cid = colors.pop(colour, None)
            if cid is None:
                out[rid] = ("not_found", 0)
                continue
            gone = {b for b in bridge if b[1] == cid}
            bridge -= gone
            out[rid] = ("removed", len(gone))
        else:
            match = [c for c in cars.values() if c[1] == name and c[3] == price and c[2] == gc]
            if not match:
                out[rid] = ("not_found", 0)
            elif match[0][0] in sold:
                out[rid] = ("refused", 0)
            else:
                car = match[0][0]
                del cars[car]
                gone = {b for b in bridge if b[0] == car}
                bridge -= gone
                out[rid] = ("removed", len(gone))
    return out, bridge


def test_removals_match_sequential_application(spark):
    removals = spark.createDataFrame(
        [(r[0], T + dt.timedelta(minutes=r[1]), r[2], r[3], r[4], r[5], r[6]) for r in REQUESTS],
        "removal_id long, requested_at timestamp, kind string, car_name string, "
        "gasoline_consumption decimal(18,2), price decimal(18,2), color_name string")
    cars = spark.createDataFrame(CARS, "car_id long, brand_name string, gasoline_consumption decimal(18,2), "
                                       "price decimal(18,2)")
    colors = spark.createDataFrame(COLORS, "color_id long, color_name string")
    bridge = spark.createDataFrame(BRIDGE, "car_id long, color_id long")
    sales = spark.createDataFrame(SALES, "car_id long")
    result = catalog.apply_removals(removals, cars, colors, bridge, sales)
    expected, left = simulate()
    got = {r["removal_id"]: (r["outcome"], r["bridge_rows_removed"]) for r in result["outcomes"].collect()}
    assert got == expected
    assert {(r[0], r[1]) for r in result["car_colors"].collect()} == left
    assert {r[0] for r in result["cars"].collect()} == {1, 2}
    assert {r[1] for r in result["colors"].collect()} == {"Red"}
