"""Properties of the daily ages over randomly generated (made-up) stays."""

from datetime import date, datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lotstats.operators import ages as A
from lotstats.operators import stays as S
from tests.fixtures import Z, sources_from_stays

BASE = datetime(2020, 1, 1)
CODES = ["111", "111B", "112", "140", "200P", "ABC", None, ""]


@st.composite
def stay(draw, i):
    arrival = BASE + timedelta(days=draw(st.integers(0, 40)), hours=draw(st.integers(0, 23)))
    open_stay = draw(st.booleans())
    release = Z if open_stay else arrival + timedelta(days=draw(st.integers(-2, 30)), hours=draw(st.integers(0, 23)))
    changed = draw(st.booleans())
    change = arrival + timedelta(days=draw(st.integers(0, 35))) if changed else Z
    return (f"P{draw(st.integers(0, 5))}-{i}" if draw(st.booleans()) else f"P{draw(st.integers(0, 5))}",
            arrival, release, draw(st.sampled_from(CODES)), change, draw(st.sampled_from(CODES)),
            draw(st.sampled_from(["CAR", "ATV", None])))


stays_strategy = st.integers(1, 12).flatmap(lambda n: st.tuples(*[stay(i) for i in range(n)]))
AS_OF = date(2020, 3, 1)
PROFILE = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@PROFILE
@given(stays_strategy, st.integers(0, 60))
def test_adjacent_windows_equal_their_union(spark, rows, cut):
    stays = S.stay_records(sources_from_stays(spark, list(rows)))
    s, e = date(2020, 1, 1), date(2020, 3, 1)
    m = s + timedelta(days=cut)
    whole = A.vehicle_ages(stays, s, e, as_of=AS_OF)
    parts = A.vehicle_ages(stays, s, m, as_of=AS_OF).unionByName(
        A.vehicle_ages(stays, m + timedelta(days=1), e, as_of=AS_OF))
    assert _rows(whole) == _rows(parts)


@PROFILE
@given(stays_strategy)
def test_age_table_has_one_row_per_key_and_ages_step_by_one(spark, rows):
    stays = S.stay_records(sources_from_stays(spark, list(rows)))
    facts = A.age_fact(stays, date(2020, 1, 1), date(2020, 3, 1), as_of=AS_OF)
    assert facts.groupBy("date", "property_id").count().filter(F.col("count") > 1).count() == 0
    ages = A.whole_stay_ages(stays.filter(~F.col("property_number").contains("-")), as_of=AS_OF)
    # A single stay per property number: its age grows by exactly one per day, code change or not.
    single = ages.groupBy("property_id").agg(F.count("*").alias("n"), F.min("date").alias("d0"),
                                             F.max("date").alias("d1"), F.min("vehicle_age").alias("a0"),
                                             F.max("vehicle_age").alias("a1"))
    keys = stays.groupBy("property_number").count().filter(F.col("count") == 1).select(
        F.col("property_number").alias("property_id"))
    for r in single.join(keys, "property_id").collect():
        assert r.n == (r.d1 - r.d0).days + 1
        assert r.a1 - r.a0 == (r.d1 - r.d0).days
