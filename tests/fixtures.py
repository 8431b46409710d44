"""Small made-up lot records for tests: every row is invented to hit one edge case."""

from datetime import date, datetime

from pyspark.sql import SparkSession

from lotstats.sources.tables import SCHEMAS, Sources

Z = datetime(1899, 12, 31)


def ts(text):
    return datetime.fromisoformat(text) if text else None


# id, received, released, code, changed, original, type - all made up for the tests.
EDGE_STAYS = [
    ("V01", "2020-01-01 00:00", "2020-01-03 10:00", "112", Z, "140", "CAR"),
    ("V02", "2019-12-30 08:00", Z, "113", Z, "113", "VAN"),
    ("V03", "2020-01-01 09:00", "2020-01-04 09:00", "111B", "2020-01-03 12:00", "111", "ATV"),
    ("V04", "2020-01-02 09:00", "2020-01-02 17:00", "125", Z, "125", "CAR"),
    ("V05", Z, "2020-01-03 09:00", "140", Z, "140", "CAR"),
    ("V06", "2020-01-03 09:00", "2020-01-04 09:00", "140", "2020-01-02 09:00", "111", "CAR"),
    ("V07", "2020-01-01 09:00", "2020-01-02 09:00", "200", "2020-01-05 09:00", "140", "CAR"),
    ("V08", "2020-01-02 09:00", "2020-01-03 09:00", "300", "2020-01-02 15:00", "112", "TRK"),
    ("V09", "2020-01-04 09:00", "2020-01-02 09:00", "112", Z, "112", "CAR"),
    ("V10", "2020-01-04 09:00", "1900-01-01 00:00", None, Z, None, None),
    ("V11", "2020-01-05 14:00", Z, "200", Z, "200", "SCOT"),
    ("V12", "2020-01-02 09:00", None, "113", None, "113", "CAR"),
    ("V13", "2019-12-01 09:00", "2020-01-02 09:00", "113A", Z, "113A", "CAR"),
]

EDGE_WINDOW = (date(2020, 1, 1), date(2020, 1, 5))
EDGE_AS_OF = date(2020, 1, 5)

# Expected daily ages of the edge stays in the window: id -> [(category, day, age)].
EDGE_EXPECTED = {
    "V01": [("accident", 1, 1), ("accident", 2, 2), ("accident", 3, 3)],
    "V02": [("abandoned", d, d + 2) for d in range(1, 6)],
    "V03": [("police_action", 1, 1), ("police_action", 2, 2), ("police_hold", 3, 3), ("police_hold", 4, 4)],
    "V04": [("scofflaw", 2, 1)],
    "V07": [("impound", 1, 1), ("impound", 2, 2)],
    "V08": [("commercial_vehicle_restriction", 2, 1), ("commercial_vehicle_restriction", 3, 2)],
    "V10": [("nocode", 4, 1), ("nocode", 5, 2)],
    "V11": [("stolen_recovered", 5, 1)],
    "V12": [("abandoned", d, d - 1) for d in range(2, 6)],
    "V13": [("abandoned", 1, 32), ("abandoned", 2, 33)],
}
SMALL_IDS = {"V03", "V11"}


def _as_ts(v):
    return v if isinstance(v, datetime) or v is None else ts(v)


def sources_from_stays(spark: SparkSession, stays) -> Sources:
    """Build the three source tables from 7-field stay rows."""
    rec, rel, ident = [], [], []
    for i, (pn, recv, release, code, changed, orig, vtype) in enumerate(stays):
        rec.append((i, pn, _as_ts(recv), code, _as_ts(changed), orig, "TC01", "LOT-A", None, ts("2020-01-06 00:00")))
        rel.append((pn, _as_ts(release), None, ts("2020-01-06 00:00")))
        ident.append((pn, vtype, None, None, None, None, "XX", None))
    return Sources(spark.createDataFrame(rec, SCHEMAS["vehicle_receiving"]),
                   spark.createDataFrame(rel, SCHEMAS["vehicle_release"]),
                   spark.createDataFrame(ident, SCHEMAS["vehicle_identification"]))


def expected_rows(ids=None, extra=()):
    rows = []
    for pn, items in EDGE_EXPECTED.items():
        if ids is not None and pn not in ids:
            continue
        for cat, day, age in items:
            rows.append((date(2020, 1, day), pn, age, cat, pn in SMALL_IDS))
    rows.extend(extra)
    return sorted(rows)
