"""Reports on a made-up skewed input, checked against plain-Python brute force.

One customer holds about a third of all purchases; the rows include NULL and
off-menu products, repeated rows, a trailing-space id and a non-member.
"""

from __future__ import annotations

import collections
import datetime as dt
import random
from decimal import Decimal

import pytest

from tillroll.plans import loyalty
from tillroll.sources.schemas import DINER_MEMBERS, DINER_MENU, DINER_PURCHASES

START = dt.date(2022, 1, 1)


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(7)
    menu = [(i, f"dish {i % 7}", Decimal(f"{i % 5}.50") if i != 4 else None) for i in range(1, 13)]
    customers = ["HOT"] + [f"C{i:03d}" for i in range(60)] + ["C001 "]
    members = [(c, START + dt.timedelta(days=rnd.randrange(0, 120))) for c in customers[:-5]]
    purchases = []
    for _ in range(6000):
        who = "HOT" if rnd.random() < 0.34 else rnd.choice(customers)
        day = START + dt.timedelta(days=rnd.randrange(0, 150))
        product = rnd.choice(list(range(1, 13)) + [None, 900])
        purchases.append((who, day, product))
        if rnd.random() < 0.05:
            purchases.append((who, day, product))  # a repeated item
    frames = (spark.createDataFrame(purchases, DINER_PURCHASES).repartition(7),
              spark.createDataFrame(menu, DINER_MENU), spark.createDataFrame(members, DINER_MEMBERS))
    return frames, purchases, {m[0]: m for m in menu}, dict(members)


def _bag(rows):
    return collections.Counter(tuple(r) for r in rows)


def test_member_rank_matches_brute_force(skewed):
    (purchases, menu, members), raw, menu_rows, joined = skewed
    expected = []
    for who, day, product in raw:
        join = joined.get(who)
        member = "Y" if join is not None and day >= join else "N"
        rank = None
        if member == "Y":
            rank = 1 + sum(1 for w, d, _ in raw if w == who and join <= d < day)
        name, price = (menu_rows[product][1], menu_rows[product][2]) if product in menu_rows else (None, None)
        expected.append((who, day, name, price, member, rank))
    got = loyalty.member_rank(purchases, menu, members).collect()
    assert _bag(got) == _bag(expected)


def test_anchor_days_match_brute_force(skewed):
    (purchases, menu, members), raw, menu_rows, joined = skewed
    after, before = [], []
    for who, join in joined.items():
        later = [d for w, d, _ in raw if w == who and d > join]
        earlier = [d for w, d, _ in raw if w == who and d <= join]
        if later:
            after += [(who, menu_rows[p][1]) for w, d, p in raw if w == who and d == min(later) and p in menu_rows]
        if earlier:
            before += [(who, menu_rows[p][1]) for w, d, p in raw if w == who and d == max(earlier) and p in menu_rows]
    assert _bag(loyalty.first_after_join(purchases, members, menu).collect()) == _bag(after)
    assert _bag(loyalty.last_before_join(purchases, members, menu).collect()) == _bag(before)


def test_profile_matches_brute_force(skewed):
    (purchases, menu, members), raw, menu_rows, joined = skewed
    expected = []
    for who in {w for w, _, _ in raw}:
        rows = [(d, p) for w, d, p in raw if w == who]
        prices = [menu_rows[p][2] for _, p in rows if p in menu_rows and menu_rows[p][2] is not None]
        points = [menu_rows[p][2] * (20 if menu_rows[p][1] == "sushi" else 10)
                  for _, p in rows if p in menu_rows and menu_rows[p][2] is not None]
        join = joined.get(who)
        pre = [menu_rows[p][2] for d, p in rows
               if join is not None and d < join and p in menu_rows and menu_rows[p][2] is not None]
        expected.append((who, sum(prices) if prices else None, len({d for d, _ in rows}),
                         sum(points) if points else None, "Y" if join else "N", join, sum(pre) if pre else None))
    got = loyalty.customer_profile(purchases, menu, members).collect()
    assert _bag(got) == _bag(expected)


def test_courier_ranks_match_brute_force(spark):
    from tillroll.plans import delivery
    from tillroll.sources.schemas import PIZZA_DELIVERIES
    rnd = random.Random(11)
    base = dt.datetime(2021, 3, 1, 11)
    rows = []
    for order in range(3000):
        runner = 1 if rnd.random() < 0.34 else rnd.randrange(2, 40)
        cancelled = rnd.random() < 0.1
        pickup = None if (cancelled and rnd.random() < 0.8) else base + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 30) // 7 * 7)
        distance = None if cancelled else Decimal(rnd.randrange(5, 250)) / 10
        duration = None if cancelled else rnd.randrange(0, 60)
        rows.append((order, runner, pickup, distance, duration, "customer " if cancelled else None))
    df = spark.createDataFrame(rows, PIZZA_DELIVERIES).repartition(5)

    def rank(pool, row):
        if row[2] is None:
            return 1 + sum(1 for r in pool if r[1] == row[1] and r[2] is not None)
        return 1 + sum(1 for r in pool if r[1] == row[1] and r[2] is not None and r[2] < row[2])

    delivered = [r for r in rows if r[5] is None]
    speeds = delivery.speed(df).collect()
    assert _bag((r["runner_id"], r["number_of_pickup"]) for r in speeds) == \
        _bag((r[1], rank(delivered, r)) for r in delivered)
    extremes = {r["order_id"]: r["number_of_pickup"] for r in delivery.duration_extremes(df).collect()}
    durations = [r[4] for r in rows if r[4] is not None]
    want = {r[0]: rank(rows, r) for r in rows if r[4] in (max(durations), min(durations))}
    assert extremes == want
