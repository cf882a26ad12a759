"""Column helpers: tokens, zone-free time differences and exact rounding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillroll.functions import list_tokens, minutes_crossed, round_ratio, seconds_crossed, token_count, token_id


def test_list_tokens_trim_and_skip_empty(spark):
    df = spark.createDataFrame([(" 3 , 7,,",), ("3,7",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(list_tokens("s")).collect()]
    assert got == [["3", "7"], ["3", "7"], [], None]
    assert [r[0] for r in df.select(token_count("s")).collect()] == [2, 2, 0, 0]


def test_token_id_only_for_integers(spark):
    df = spark.createDataFrame([("12",), ("+3",), ("3.0",), ("x1",), ("99999999999999999999",)], "t string")
    assert [r[0] for r in df.select(token_id(F.col("t"))).collect()] == [12, 3, None, None, None]


def test_boundaries_crossed_ignore_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 1, 3, 10, 0, 50), dt.datetime(2021, 1, 3, 10, 1, 10)),
                                (dt.datetime(2021, 1, 3, 10, 1, 10), dt.datetime(2021, 1, 3, 10, 0, 50))],
                               "a timestamp_ntz, b timestamp_ntz")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/New_York", "Asia/Kathmandu"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [tuple(r) for r in df.select(minutes_crossed("a", "b"), seconds_crossed("a", "b")).collect()]
            assert got == [(1, 20), (-1, -20)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_round_ratio_half_away_from_zero(spark):
    df = spark.createDataFrame([(1005, 1000), (-1005, 1000), (25, 2), (1, 3), (5, 0), (None, 2)], "n long, d long")
    got = [r[0] for r in df.select(round_ratio("n", "d", 2)).collect()]
    assert got == [1.01, -1.01, 12.5, 0.33, None, None]
    whole = [r[0] for r in df.select(round_ratio("n", "d", 0)).collect()]
    assert whole[:4] == [1.0, -1.0, 13.0, 0.0]


def test_repeat_rows_regenerates_exact_copies(spark):
    from tillroll.operators import repeat_rows
    df = spark.createDataFrame([("a", 0), ("b", 1), ("c", 10), ("d", None), ("e", 9000)], "k string, n long")
    counts = {r[0]: r[1] for r in repeat_rows(df, "n", chunk=7).groupBy("k").count().collect()}
    assert counts == {"b": 1, "c": 10, "e": 9000}


def test_blocked_rank_equals_plain_rank(spark):
    import datetime as dt
    from tillroll.operators import rank_within
    base = dt.datetime(2021, 1, 1, 8)
    rows = [(1, base + dt.timedelta(hours=h)) for h in (0, 0, 5, 20, 20, 26, 49)]
    rows += [(1, None), (1, None), (2, base), (2, None)]
    df = spark.createDataFrame(rows, "k long, t timestamp_ntz")
    import collections
    plain = [tuple(r) for r in rank_within(df, ["k"], "t", "r").collect()]
    blocked = [tuple(r) for r in rank_within(df, ["k"], "t", "r", block=F.to_date).collect()]
    assert collections.Counter(plain) == collections.Counter(blocked)
    assert sorted(r[2] for r in plain if r[0] == 1) == [1, 1, 3, 4, 4, 6, 7, 8, 8]
    assert sorted(r[2] for r in plain if r[0] == 2) == [1, 2]


def test_ties_of_large_sums_round_away_from_zero(spark):
    from decimal import ROUND_HALF_UP, Decimal
    from tillroll.functions.rounding import round_ratio
    # n / d lies exactly between two hundredths.
    pairs = [(2011 * k, 200 * k) for k in range(10**12, 5 * 10**12, 10**12 // 25 + 7)]
    df = spark.createDataFrame(pairs, "n long, d long").select("n", "d", round_ratio("n", "d", 2).alias("r"))
    for n, d, r in df.collect():
        assert r == float((Decimal(n) / d).quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_filled_spine_when_everyone_registered_early(spark):
    import datetime as dt
    from tillroll.plans import delivery
    from tillroll.sources.schemas import PIZZA_COURIERS
    couriers = spark.createDataFrame([(1, dt.date(2020, 12, 1)), (2, dt.date(2020, 12, 31))], PIZZA_COURIERS)
    assert [tuple(r) for r in delivery.weekly_signups_filled(couriers).collect()] == [(dt.date(2021, 1, 1), 0)]
    assert delivery.weekly_signups(couriers).count() == 0


def test_round_ratio_matches_exact_decimal_rounding(spark):
    import random
    from decimal import ROUND_HALF_UP, Decimal
    rnd = random.Random(3)
    pairs = [(rnd.randrange(-10**9, 10**9), rnd.randrange(1, 10**4)) for _ in range(2000)]
    pairs += [(k * 5, 1000) for k in range(-200, 200)]          # exact ties at 2 places
    pairs += [(rnd.randrange(0, 10**12), rnd.randrange(1, 10**6)) for _ in range(600)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", round_ratio("n", "d", 2).alias("r2"), round_ratio("n", "d", 0).alias("r0")).collect()
    for row in got:
        exact = Decimal(row["n"]) / Decimal(row["d"])
        assert row["r2"] == float(exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)), (row["n"], row["d"])
        assert row["r0"] == float(exact.quantize(Decimal("1"), rounding=ROUND_HALF_UP)), (row["n"], row["d"])


def test_boundaries_crossed_match_floor_division(spark):
    import datetime as dt
    import random
    rnd = random.Random(5)
    epoch = dt.datetime(1970, 1, 1)

    def some_time():
        return epoch + dt.timedelta(microseconds=rnd.randrange(-10**15, 2 * 10**15))

    pairs = [(some_time(), some_time()) for _ in range(1500)]
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    got = df.select("a", "b", minutes_crossed("a", "b").alias("m"), seconds_crossed("a", "b").alias("s")).collect()

    def micros(t):
        return (t - epoch) // dt.timedelta(microseconds=1)

    for row in got:
        a, b = micros(row["a"]), micros(row["b"])
        assert row["m"] == b // 60_000_000 - a // 60_000_000
        assert row["s"] == b // 1_000_000 - a // 1_000_000


def test_tokens_match_plain_python_rule(spark):
    import random
    import re
    rnd = random.Random(9)
    # Made-up list texts mixing valid ids, spacing, empty pieces and junk tokens.
    pieces = ["3", " 7", "12 ", " 040 ", "", " ", "+5", "-2", "x1", "3.0", "99999999999999999999"]
    texts = [",".join(rnd.choice(pieces) for _ in range(rnd.randrange(0, 6))) for _ in range(400)] + [None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select("s", list_tokens("s").alias("tokens"),
                    F.transform(list_tokens("s"), lambda t: token_id(t)).alias("ids")).collect()
    for row in got:
        if row["s"] is None:
            assert row["tokens"] is None
            continue
        want = [p.strip(" ") for p in row["s"].split(",") if p.strip(" ")]
        assert row["tokens"] == want
        ids = [int(t) if re.fullmatch(r"[+-]?[0-9]+", t) and abs(int(t)) < 2**63 else None for t in want]
        assert row["ids"] == ids
