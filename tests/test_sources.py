"""Reading tables strictly: declared types, missing columns, bad values and sources from elsewhere."""

from datetime import date

import pytest

from lotstats.plans import reports
from lotstats.sources import read_table, scan_with_rejects
from tests.fixtures import EDGE_AS_OF, EDGE_STAYS, EDGE_WINDOW, sources_from_stays


def test_missing_column_is_named(spark, scratch):
    spark.createDataFrame([("L", "Lot", 5)], "lot_code string, lot_name string, spaces int").write.parquet(f"{scratch}/storage_lots.parquet")
    with pytest.raises(ValueError, match="capacity"):
        read_table(spark, scratch, "storage_lots")


def test_rows_that_break_the_schema_are_set_aside(spark, scratch):
    # Made-up file whose capacity is text.
    rows = [("L1", "North", "12", date(2020, 1, 1), None), ("L2", "South", "many", None, None), (None, "East", "3", None, None)]
    spark.createDataFrame(rows, "lot_code string, lot_name string, capacity string, opened_on date, closed_on date").write.parquet(
        f"{scratch}/storage_lots.parquet")
    good, rejects = scan_with_rejects(spark, scratch, "storage_lots")
    assert [tuple(r) for r in good.collect()] == [("L1", "North", 12, date(2020, 1, 1), None)]
    assert {(r.reason, "many" in r.row) for r in rejects.collect()} == {("bad_capacity", True), ("missing_lot_code", False)}


def test_jobs_take_sources_from_elsewhere(spark):
    src = sources_from_stays(spark, EDGE_STAYS)
    assert reports.vehicle_ages(spark, src, *EDGE_WINDOW, as_of=EDGE_AS_OF).count() == 26


def test_summary_of_a_window_without_vehicles(spark):
    src = sources_from_stays(spark, EDGE_STAYS)
    assert reports.daily_summary(spark, src, date(2001, 1, 1), date(2001, 1, 5), as_of=EDGE_AS_OF).count() == 0
