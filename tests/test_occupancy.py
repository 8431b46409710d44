"""Occupancy reports over the made-up edge stays, counted by hand."""

from datetime import date

from lotstats.operators import ages as A
from lotstats.operators import occupancy as O
from lotstats.operators import stays as S
from lotstats.operators.spans import age_spans
from lotstats.sources import SCHEMAS
from tests.fixtures import EDGE_AS_OF, EDGE_STAYS, EDGE_WINDOW, sources_from_stays

DAYS = [date(2020, 1, d) for d in range(1, 6)]


def test_daily_flows(spark):
    valid = S.accepted(S.resolve_stays(S.stay_records(sources_from_stays(spark, EDGE_STAYS)), EDGE_AS_OF))
    got = O.daily_flows(spark, valid, *EDGE_WINDOW).orderBy("date").collect()
    assert [tuple(r) for r in got] == list(zip(DAYS, [3, 3, 0, 2, 1], [0, 3, 2, 1, 0], [5, 8, 5, 4, 4]))


def test_rolling_mean_counts_missing_days_as_zero(spark):
    daily = spark.createDataFrame([(DAYS[0], 7), (DAYS[2], 14)], "date date, on_lot long")
    got = O.rolling_mean(spark, daily, DAYS[2], DAYS[3], "on_lot", 7).orderBy("date").collect()
    assert [tuple(r) for r in got] == [(DAYS[2], 14, 3.0), (DAYS[3], 0, 3.0)]


def test_vehicles_per_lot_and_full_lots(spark):
    src = sources_from_stays(spark, EDGE_STAYS)
    spans = age_spans(S.stay_records(src), *EDGE_WINDOW, as_of=EDGE_AS_OF)
    lots = spark.createDataFrame([("LOT-A", "A", 10, None, None)], SCHEMAS["storage_lots"])
    on_lots = O.lot_occupancy(O.vehicles_per_lot(spark, spans, src.receiving, *EDGE_WINDOW), lots)
    assert {(r.date, r.on_lot, r.utilization) for r in on_lots.collect()} == set(zip(DAYS, [5, 8, 5, 4, 4], [0.5, 0.8, 0.5, 0.4, 0.4]))
    # 5 spaces until the third, 5 more on the second alone, none after: 5 of 5 and of 0 are too many, 8 of 10 are not.
    sections = [(1, "LOT-A", 5, date(2019, 1, 1), DAYS[2]), (2, "LOT-A", 5, DAYS[1], DAYS[1]), (3, "LOT-B", 99, date(2019, 1, 1), None)]
    full = O.over_capacity(on_lots.select("date", "lot_code", "on_lot"), spark.createDataFrame(sections, SCHEMAS["lot_sections"]))
    assert sorted((r.date, r.capacity, r.utilization) for r in full.collect()) == [(DAYS[0], 5, 1.0), (DAYS[2], 5, 1.0), (DAYS[3], 0, None), (DAYS[4], 0, None)]


def test_exactly_the_share_is_no_alert(spark):
    on_lots = spark.createDataFrame([(DAYS[0], "L", 9), (DAYS[1], "L", 10)], "date date, lot_code string, on_lot long")
    full = O.over_capacity(on_lots, spark.createDataFrame([(1, "L", 10, DAYS[0], None)], SCHEMAS["lot_sections"]))
    assert [r.date for r in full.collect()] == [DAYS[1]]


def test_audit_names_each_difference(spark):
    row = lambda p, age=1, code="nocode": (DAYS[0], p, age, code, False)
    stored = [row("same"), row("old"), row("aged", 5), row("twice"), row("twice", 2), row("null", 1, None)]
    computed = [row("same"), row("aged", 6), row("new"), row("twice"), row("null", 1, None)]
    got = A.audit_ages(*(spark.createDataFrame(rows, SCHEMAS["prior_ages"]) for rows in (stored, computed))).collect()
    assert {r.property_id: (r.status, r.stored_age, r.computed_age) for r in got} == {
        "old": ("stale", 1, None), "aged": ("changed", 5, 6), "new": ("missing", None, 1), "twice": ("repeated", None, 1)}
