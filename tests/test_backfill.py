"""Backfill and upsert cases on hand-made age tables."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from lotstats.operators.ages import age_fact, age_fact_on
from lotstats.operators import stays as S
from lotstats.plans import backfill as B
from tests.fixtures import EDGE_AS_OF, EDGE_STAYS, sources_from_stays

D = [date(2020, 1, d) for d in range(1, 6)]


def _table(spark, rows):
    return spark.createDataFrame(rows, B.AGE_SCHEMA)


def _content(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path).select("date", "property_id", "vehicle_age",
                                                                     "pickupcode", "dirtbike").collect())


def test_pending_dates(spark):
    target = _table(spark, [(D[i], "X", 1, "nocode", False) for i in (0, 1, 3, 4)])
    got = [r.date for r in B.missing_dates(spark, target, D[0], D[4]).orderBy("position").collect()]
    assert got == [D[4], D[2], D[0]]
    forced = [r.date for r in B.missing_dates(spark, target, D[0], D[4], force=True).orderBy("position").collect()]
    assert forced == D[::-1]
    assert B.missing_dates(spark, target, D[4], D[0]).count() == 0


def test_duplicate_key_keeps_latest_category(spark, scratch):
    stays = [("K1", "2020-01-01 09:00", "2020-01-01 18:00", "112", None, "112", "CAR"),
             ("K1", "2020-01-01 10:00", "2020-01-01 19:00", "140", None, "140", "CAR")]
    src = S.stay_records(sources_from_stays(spark, stays))
    path = f"{scratch}/ages"
    B.run_backfill(spark, src, path, D[0], D[0], as_of=EDGE_AS_OF)
    assert [(r.pickupcode, r.vehicle_age) for r in spark.read.parquet(path).collect()] == [("impound", 1)]


def _only(ids):
    return [s for s in EDGE_STAYS if s[0] in ids]


def test_backfill_skips_empty_dates_or_stops(spark, scratch):
    stays = S.stay_records(sources_from_stays(spark, _only({"V07", "V11"})))
    path = f"{scratch}/ages"
    B.run_backfill(spark, stays, path, D[0], D[4], as_of=EDGE_AS_OF)
    assert sorted({r.date for r in spark.read.parquet(path).collect()}) == [D[0], D[1], D[4]]
    path2 = f"{scratch}/ages_stop"
    B.run_backfill(spark, stays, path2, D[0], D[4], as_of=EDGE_AS_OF, stop_at_empty=True)
    assert sorted({r.date for r in spark.read.parquet(path2).collect()}) == [D[4]]


def test_window_arguments():
    assert B.backfill_window(date(2025, 11, 1), 61, as_of=date(2026, 1, 31)) == (date(2025, 11, 1), date(2025, 12, 31))
    assert B.backfill_window(None, None, as_of=date(2026, 1, 31)) == (date(2000, 1, 1), date(2026, 1, 30))
    for start, n in ((date(2025, 1, 1), None), (None, 3), (date(2025, 1, 1), 0)):
        with pytest.raises(ValueError):
            B.backfill_window(start, n, as_of=date(2026, 1, 31))


def test_only_pending_days_are_expanded(spark, data_root):
    """Two days are pending in ten years, as on a daily run over the default window."""
    stays = S.stay_records(B.load_sources(spark, f"{data_root}/sf0.001"))
    first, last = date(2016, 1, 1), date(2025, 12, 31)
    held = B.date_spine(spark, first, last).selectExpr("date", "'X' property_id", "1 vehicle_age", "'nocode' pickupcode", "false dirtbike")
    days = [r.date for r in B.pending_dates(spark, held, first, last).collect()]
    rows = age_fact_on(stays, days, as_of=date(2026, 1, 31))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "2025-12-31" in plan and "2016-01-02" in plan  # each scan has the bounds of its own day
    assert {r[0] for r in rows.select("date").distinct().collect()} <= {first, last}


def test_scattered_days_equal_the_window(spark, data_root):
    """Every other day of five years: a thousand separate days, in a query no longer than for one run."""
    stays = S.stay_records(B.load_sources(spark, f"{data_root}/sf0.001"))
    first, as_of = date(2021, 1, 1), date(2026, 1, 31)
    days = [first + timedelta(days=i) for i in range(0, 1800, 2)]
    some = age_fact_on(stays, days, as_of=as_of)
    whole = age_fact(stays, first, days[-1], as_of=as_of)
    assert len(some._jdf.queryExecution().logical().toString()) < 200_000
    assert sorted(map(tuple, some.collect())) == sorted(map(tuple, whole.filter(F.datediff("date", F.lit(first)) % 2 == 0).collect()))
