"""Classification of codes and vehicle types, and the zero-date rule, on hand-made values."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lotstats.functions import base_code, category, is_hold, is_small, is_zero

CASES = {
    "police_action": ["111", "111A", "111b", "111B ", "1A1B1"],
    "police_hold": ["111B", "111M", "111N", "111P", "111S", "200P", "1111"],
    "accident": ["112", "0112", "-112"],
    "abandoned": ["113"],
    "scofflaw": ["125"],
    "impound": ["140", "140X"],
    "stolen_recovered": ["200", "200A"],
    "commercial_vehicle_restriction": ["300"],
    "nocode": [None, "", "ABC", "999", "1000", "111.0", "99999999999999"],
}


def test_categories(spark):
    rows = [(c, want) for want, codes in CASES.items() for c in codes]
    df = spark.createDataFrame(rows, "code string, want string")
    got = df.select("code", "want", category(F.col("code")).alias("got")).collect()
    assert [(r.code, r.got) for r in got] == [(r.code, r.want) for r in got]


def test_base_codes(spark):
    rows = [("111B ", 111), ("-112", 112), ("0112", 112), ("2OO", 2), (None, None), ("", None),
            ("ABC", None), ("99999999999999", None)]
    df = spark.createDataFrame(rows, "code string, want int")
    got = df.select("want", base_code(F.col("code")).alias("got")).collect()
    assert all(r.want == r.got for r in got)


def test_hold_codes_exact(spark):
    rows = [("111B", True), ("111b", False), ("111B ", False), (None, False), ("200P", True)]
    df = spark.createDataFrame(rows, "code string, want boolean")
    assert all(r.want == r.got for r in df.select("want", is_hold(F.col("code")).alias("got")).collect())


@pytest.mark.parametrize("vtype,want", [("DB", True), ("SCOT", True), ("ATV", True), ("atv", False),
                                        ("VAN", False), ("", False), (None, False), ("ATV ", False)])
def test_small_types(spark, vtype, want):
    df = spark.createDataFrame([(vtype,)], "t string")
    assert df.select(is_small(F.col("t"))).first()[0] is want


def test_zero_dates(spark):
    rows = [(datetime(1899, 12, 31), True), (datetime(1900, 12, 30, 23, 59), True),
            (datetime(1900, 12, 31), False), (datetime(1910, 12, 31), False), (None, True)]
    df = spark.createDataFrame(rows, "t timestamp_ntz, want boolean")
    assert all(r.want == r.got for r in df.select("want", is_zero(F.col("t")).alias("got")).collect())
