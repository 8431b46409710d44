"""Hand-derived stays through the whole pipeline: selection, validation, split, expansion."""

from datetime import date, datetime

from pyspark.sql import functions as F

from lotstats.operators import ages as A
from lotstats.operators import intervals as I
from lotstats.operators import rosters as R
from lotstats.operators import stays as S
from lotstats.operators import summaries as M
from tests.fixtures import EDGE_AS_OF, EDGE_STAYS, EDGE_WINDOW, Z, expected_rows, sources_from_stays


def _stays(spark):
    return S.stay_records(sources_from_stays(spark, EDGE_STAYS))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_edge_stays_daily_ages(spark):
    got = A.vehicle_ages(_stays(spark), *EDGE_WINDOW, as_of=EDGE_AS_OF)
    assert _rows(got) == expected_rows()
    assert len(expected_rows()) == 26


def test_midnight_window_drops_late_arrival(spark):
    got = A.vehicle_ages(_stays(spark), *EDGE_WINDOW, as_of=EDGE_AS_OF, boundary="midnight")
    assert _rows(got) == [r for r in expected_rows() if r[1] != "V11"]


def test_uncapped_first_segment(spark):
    got = A.vehicle_ages(_stays(spark), *EDGE_WINDOW, as_of=EDGE_AS_OF, cap_at_release=False)
    extra = [(date(2020, 1, 3), "V07", 3, "impound", False), (date(2020, 1, 4), "V07", 4, "impound", False)]
    assert _rows(got) == expected_rows(extra=extra)


def test_rejects(spark):
    got = {(r.property_number, r.reason) for r in S.rejected_stays(_stays(spark)).collect()}
    assert got == {("V05", "bad_receive_date"), ("V06", "change_before_receive")}


def test_strict_rejects_raise(spark):
    import pytest
    with pytest.raises(Exception, match="code change before arrival"):
        S.rejected_stays(_stays(spark), strict=True).collect()


def test_summary_example(spark):
    facts = A.age_fact(_stays(spark), *EDGE_WINDOW, as_of=EDGE_AS_OF)
    rows = {(r.date, r.quantity, round(r.average, 6), r.medianage) for r in
            M.daily_summary(facts).filter((F.col("pickupcode") == "abandoned") & ~F.col("dirtbike")).collect()}
    assert (date(2020, 1, 1), 2, 17.5, 17.5) in rows
    assert (date(2020, 1, 2), 3, 12.666667, 4.0) in rows


def test_stay_of_a_few_hours_counts_one_day(spark):
    stays = S.stay_records(sources_from_stays(spark, [("H7", "2022-03-09 07:15", "2022-03-09 11:40", "125", Z, "125", "SCOT")]))
    got = A.vehicle_ages(stays, date(2022, 3, 1), date(2022, 3, 31), as_of=date(2022, 4, 1))
    assert _rows(got) == [(date(2022, 3, 9), "H7", 1, "scofflaw", True)]


def test_segment_days_fill_their_bucket(spark):
    # Made-up segments over the end of a leap February; the second has spent 12 days under another code.
    seg = spark.createDataFrame(
        [("L1", date(2024, 2, 27), date(2024, 3, 2), "113", "SUV", 0), ("L2", date(2024, 3, 1), date(2024, 3, 1), "113", "SUV", 12),
         ("L3", date(2024, 2, 29), date(2024, 3, 1), "140", "DB", 0)],
        "property_id string, start_date date, end_date date, code string, vehicle_type string, days_offset int")
    days = I.expand_days(seg)
    assert [r.vehicle_age for r in days.filter("property_id = 'L1'").orderBy("date").collect()] == [1, 2, 3, 4, 5]
    march = R.rosters_wide(days).filter(F.col("date") == date(2024, 3, 1)).first()
    assert [tuple(p) for p in march["abandoned"]] == [(4, "L1"), (13, "L2")]
    assert [tuple(p) for p in march["impound_db"]] == [(2, "L3")]
    assert march["abandoned_db"] == [] and march["accident"] == []


def test_flatten_round_trip(spark):
    ages = A.whole_stay_ages(_stays(spark), as_of=EDGE_AS_OF)
    back = R.flatten_rosters(R.rosters_wide(ages))
    assert _rows(back.select(*I.AGE_COLUMNS)) == _rows(ages)


def test_separate_days_equal_the_whole_window(spark, monkeypatch):
    monkeypatch.setattr(A, "SCAN_GAP_DAYS", 1)  # else these few days would share one scan
    wanted = [date(2020, 1, 5), date(2020, 1, 1), date(2020, 1, 2)]
    whole = A.age_fact(_stays(spark), *EDGE_WINDOW, as_of=EDGE_AS_OF)
    for scans in (1, 2, 6):
        some = A.age_fact_on(_stays(spark), wanted, as_of=EDGE_AS_OF, max_scans=scans)
        assert _rows(some) == _rows(whole.filter(F.col("date").isin(wanted)))


def test_empty_supplied_rows(spark):
    empty = spark.createDataFrame([], S.conform_stays(_stays(spark)).schema)
    assert A.whole_stay_ages(S.conform_stays(empty), as_of=EDGE_AS_OF).count() == 0


def test_reversed_spine_is_empty(spark):
    assert I.date_spine(spark, date(2020, 1, 5), date(2020, 1, 1)).count() == 0


def test_raw_release_bounds_keep_the_same_stays(spark):
    from lotstats.operators import occupancy as O
    # Made-up stays on every edge of the year 2025: releases at its first midnight, its last
    # second and the next midnight, a zero release, a release before arrival, a late arrival.
    zero = datetime(1899, 12, 30)
    rows = [
        ("A", datetime(2024, 12, 20, 9), datetime(2025, 1, 1, 0, 0, 0), "140"),
        ("B", datetime(2025, 12, 30, 9), datetime(2025, 12, 31, 23, 59, 59), "112"),
        ("C", datetime(2025, 12, 30, 9), datetime(2026, 1, 1, 0, 0, 0), "112"),
        ("D", datetime(2025, 3, 1, 9), zero, "113"),
        ("E", datetime(2025, 6, 10, 9), datetime(2025, 6, 1, 9), "140"),
        ("F", datetime(2025, 12, 31, 23, 0), datetime(2025, 12, 31, 23, 30), "140"),
        ("G", datetime(2024, 12, 31, 23, 59, 59), datetime(2024, 12, 31, 23, 59, 59), "140"),
    ]
    stays = spark.createDataFrame(
        [(p, recv, rel, code, None, None, "CAR") for p, recv, rel, code in rows],
        "property_number string, receiving_date_time timestamp_ntz, release_date_time timestamp_ntz, "
        "pickup_code string, pickup_code_change_date timestamp_ntz, original_pickup_code string, "
        "property_type string")
    valid = S.accepted(S.resolve_stays(stays, date(2026, 1, 31)))
    with_raw = O.dwell_population(valid, 2025)
    without_raw = O.dwell_population(valid.drop("release_date_time", "receiving_date_time"), 2025)
    assert _rows(with_raw) == _rows(without_raw)
    assert with_raw.count() == 3


def test_wide_rosters_copy_a_long_stay_once_a_block(spark):
    """Made-up stretches of 100 days: one shuffle, with a row for each block of days instead of each day."""
    first, last = date(2024, 2, 27), date(2024, 6, 5)
    rows = [(f"P{i}", "impound", i % 2 == 0, first, last, date(2024, 2, 26 - i)) for i in range(4)]
    wide = R.rosters_of_stretches(spark.createDataFrame(rows, "property_id string, pickupcode string, dirtbike boolean, first_date date, last_date date, day_zero date"))
    assert wide._jdf.queryExecution().optimizedPlan().toString().count("Repartition") == 1
    found = {r.date: r for r in wide.collect()}
    assert (min(found), max(found), len(found)) == (first, last, 100)
    assert [tuple(p) for p in found[last].impound] == [(101, "P1"), (103, "P3")] and [tuple(p) for p in found[first].impound_db] == [(1, "P0"), (3, "P2")]


def test_flattened_rosters_of_stretches_give_one_row_a_day(spark):
    """Made-up: two equal stretches of 20 days and one of a small vehicle; repeats are kept."""
    rows = [("P1", "impound", False)] * 2 + [("P2", "nocode", True)]
    stretch = (date(2023, 12, 25), date(2024, 1, 13), date(2023, 12, 24))
    wide = R.rosters_of_stretches(spark.createDataFrame([(*r, *stretch) for r in rows], "property_id string, pickupcode string, dirtbike boolean, first_date date, last_date date, day_zero date"))
    got = sorted(tuple(r) for r in R.flatten_rosters(wide).select("property_id", "pickupcode", "dirtbike", "vehicle_age").collect())
    assert got == sorted((*r, age) for r in rows for age in range(1, 21))
