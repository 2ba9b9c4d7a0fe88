"""Figures that hide single buyers, and phones mistyped once, against plain loops."""

import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from forecourt.plans.anonymous import DETAIL, anonymous_figures


def plain_figures(rows, least):
    rest, out = rows, set()
    for withheld in range(5):
        groups = defaultdict(list)
        for row in rest:
            groups[row[:6 - withheld]].append(row)
        rest = []
        for key, members in groups.items():
            if len({m[6] for m in members}) < least:
                rest += members
            else:
                mean = (sum(m[7] for m in members) / len(members)).quantize(Decimal("0.01"), ROUND_HALF_UP)
                out.add((withheld, *key, *[None] * withheld, len(members), mean))
    return out


def test_every_figure_rests_on_enough_buyers(spark):
    rng = random.Random(5)
    rows = [(rng.choice("AB"), 2022, rng.choice(["US", None]), rng.choice("mno"), rng.randint(1, 3), rng.choice(["red", "blue", None]),
             f"b{rng.randint(0, 40)}", Decimal(rng.randint(1, 999)) / 100) for _ in range(400)]
    rows += [("C", 2023, None, "x", 1, "red", "one buyer", Decimal("5.00"))] * 50
    schema = ", ".join(f"{c} {t}" for c, t in DETAIL.items()) + ", buyer string, price decimal(18,2)"
    for least in (1, 4, 12):
        got = [tuple(r) for r in anonymous_figures(spark.createDataFrame(rows, schema), least).collect()]
        assert len(got) == len(set(got)) and set(got) == plain_figures(rows, least)
    assert anonymous_figures(spark.createDataFrame([], schema), 2).count() == 0


def one_mistake(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) < len(b):
        return any(b[:i] + b[i + 1:] == a for i in range(len(b)))
    wrong = [i for i in range(len(a)) if a[i] != b[i]]
    return len(wrong) == 1 or (len(wrong) == 2 and wrong[1] == wrong[0] + 1
                               and a[wrong[0]] == b[wrong[1]] and a[wrong[1]] == b[wrong[0]])
