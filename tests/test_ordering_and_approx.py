"""Global numbering against a brute-force sort, and approximate aggregates against exact ones."""

import random
from datetime import date, timedelta

from pyspark.sql import functions as F

from lotstats.operators import occupancy as O
from lotstats.operators.ordering import with_position


def test_position_matches_sorted_order(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 50), f"k{rng.randint(0, 9)}") for _ in range(3000)]
    df = spark.createDataFrame(rows, "a int, b string").repartition(7)
    got = [(r.position, r.a, r.b) for r in
           with_position(spark, df, [F.col("a").desc(), F.col("b").asc()]).orderBy("position").collect()]
    want = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert [g[0] for g in got] == list(range(1, len(rows) + 1))
    assert [(g[1], g[2]) for g in got] == want


def test_quantiles_within_rank_error(spark):
    rng = random.Random(3)
    base = date(2025, 1, 1)
    rows = []
    for i in range(5000):
        arrival = base + timedelta(days=rng.randint(0, 200))
        dwell = int(rng.expovariate(1 / 20)) + (40 if i % 7 == 0 else 0)
        rows.append((f"P{i}", arrival, arrival + timedelta(days=dwell), "140" if i % 2 else "112", False))
    valid = spark.createDataFrame(rows, "property_number string, arrival_date date, release_date date, "
                                        "pickup_code string, release_open boolean")
    got = {r.category: r for r in O.dwell_quantiles(valid, 2025).collect()}
    for cat, code in (("impound", "140"), ("accident", "112")):
        values = sorted((r[2] - r[1]).days + 1 for r in rows if r[3] == code and r[2].year == 2025)
        n = len(values)
        assert got[cat].stays == n
        for q, v in ((0.5, got[cat].p50), (0.9, got[cat].p90), (0.99, got[cat].p99)):
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert sum(x >= v for x in values) >= (1 - q - 0.01) * n


def test_distinct_estimate_within_five_percent(spark):
    rows = [(date(2025, 1 + (i % 3), 1 + (i % 28)), f"P{i % 4000}") for i in range(60000)]
    ages = spark.createDataFrame(rows, "date date, property_id string")
    spans = ages.selectExpr("property_id", "date first_date", "date last_date", "date_sub(date, 1) day_zero", "'nocode' pickupcode", "false dirtbike")
    exact = {r.m: r.n for r in ages.groupBy(F.trunc("date", "month").alias("m"))
             .agg(F.count_distinct("property_id").alias("n")).collect()}
    for r in O.monthly_distinct_approx(spans).collect():
        assert abs(r.approx_vehicles - exact[r.month]) <= 0.05 * exact[r.month]
        assert r.vehicle_days == 20000
