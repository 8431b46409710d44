"""Stay records: the join of the three sources, window selection and validation.

A stay is one combination of an arrival row, a release row and an identification row with
exactly equal property numbers (case and white space matter). Repeated rows multiply and
unmatched vehicles drop out, as in any inner join. All window predicates are written on the
raw columns, so that Catalyst pushes the date bounds into the Parquet scans of the arrival
and release tables before the join.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotstats.functions.dates import as_date, end_of_day, is_zero, start_of_day
from lotstats.sources.tables import Sources

STAY_COLUMNS = ["property_number", "receiving_date_time", "release_date_time", "pickup_code",
                "pickup_code_change_date", "original_pickup_code", "property_type"]

VALID_COLUMNS = ["property_number", "arrival_date", "release_date", "change_date", "pickup_code",
                 "original_pickup_code", "property_type"]

BAD_RECEIVE = "bad_receive_date"
CHANGE_BEFORE_RECEIVE = "change_before_receive"



def _recv() -> Column:
    return F.col("receiving_date_time")


def _rel() -> Column:
    return F.col("release_date_time")


def _change() -> Column:
    return F.col("pickup_code_change_date")


def stay_records(src: Sources) -> DataFrame:
    """Inner join of arrival, release and identification rows on the exact property number."""
    rec = src.receiving.select("property_number", "receiving_date_time", "pickup_code",
                               "pickup_code_change_date", "original_pickup_code")
    rel = src.release.select("property_number", "release_date_time")
    ident = src.identification.select("property_number", "property_type")
    return rec.join(rel, "property_number").join(ident, "property_number").select(*STAY_COLUMNS)


def conform_stays(rows: DataFrame) -> DataFrame:
    """Caller-supplied stay rows: the seven stay columns by name, cast to the stay types."""
    from lotstats.sources.tables import S, TS
    types = dict(zip(STAY_COLUMNS, [S, TS, TS, S, TS, S, S]))
    return rows.select(*[F.col(c).cast(types[c]).alias(c) for c in STAY_COLUMNS])


def resolved_release(as_of: date) -> Column:
    """The release time with a zero release replaced by 23:59:59 on ``as_of``."""
    return F.when(is_zero(_rel()), end_of_day(as_of)).otherwise(_rel())


def _release_at_least(day: date, as_of: date) -> Column:
    # The first term is a superset test on the raw column; Parquet can evaluate it, and it
    # lets the scan skip row groups. The second is the exact test on the resolved value.
    raw = is_zero(_rel()) | (_rel() >= start_of_day(day))
    return raw & (resolved_release(as_of) >= start_of_day(day))


def window_filter(start: date | None = None, end: date | None = None, *, as_of: date,
                  boundary: str = "day") -> Column:
    """Predicate selecting the stays on the lot during ``[start, end]`` (inclusive dates).

    ``boundary="day"`` covers whole days: arrived before the day after ``end`` and released
    (a zero release counting as ``as_of`` 23:59:59) at or after midnight of ``start``.
    ``boundary="midnight"`` is the literal test of the source system, with both bounds at
    midnight: arrival or release inside ``[start, end]`` or spanning it, so a stay that
    touches no midnight of the window is not selected. With neither bound every stay passes;
    with one bound only that side is tested.
    """
    if boundary not in ("day", "midnight"):
        raise ValueError(f"boundary must be 'day' or 'midnight', not {boundary!r}")
    start = as_date(start) if start is not None else None
    end = as_date(end) if end is not None else None
    if start is not None and end is not None and boundary == "midnight":
        sm, em, rel = start_of_day(start), start_of_day(end), resolved_release(as_of)
        return (_recv().between(sm, em) | rel.between(sm, em) | ((_recv() <= sm) & (rel >= em)))
    if start is not None and end is None and boundary == "midnight":
        return _release_at_least(start, as_of)
    if end is not None and boundary == "midnight" and start is None:
        return _recv() <= start_of_day(end)
    test = F.lit(True)
    if end is not None:
        test = test & (_recv() < start_of_day(end + timedelta(days=1)))
    if start is not None:
        test = test & _release_at_least(start, as_of)
    return test


def select_window(stays: DataFrame, start: date | None = None, end: date | None = None, *,
                  as_of: date, boundary: str = "day") -> DataFrame:
    """Stays in the window, in stay columns, with the release resolved (see :func:`window_filter`)."""
    picked = stays.filter(window_filter(start, end, as_of=as_of, boundary=boundary))
    return picked.withColumn("release_date_time", resolved_release(as_of)).select(*STAY_COLUMNS)


def reject_reason() -> Column:
    """Why a stay cannot be expanded, or null. A zero arrival is tested first."""
    change_date, arrival_date = F.to_date(_change()), F.to_date(_recv())
    return (F.when(is_zero(_recv()), F.lit(BAD_RECEIVE))
            .when(~is_zero(_change()) & (change_date < arrival_date), F.lit(CHANGE_BEFORE_RECEIVE)))


def resolve_stays(stays: DataFrame, as_of: date, keep: tuple[str, ...] = ()) -> DataFrame:
    """Stay records with their dates resolved, still in raw form plus derived columns.

    Adds ``arrival_date``, ``release_date`` (``as_of`` for a zero release), ``change_date``
    (null for a zero change), ``release_open`` (the release was zero), ``release_ts`` (the
    resolved release time) and ``reject_reason``. Columns named in ``keep`` are carried along.
    """
    return stays.select(
        *STAY_COLUMNS, *keep,
        F.to_date(_recv()).alias("arrival_date"),
        F.when(is_zero(_rel()), F.lit(as_date(as_of))).otherwise(F.to_date(_rel())).alias("release_date"),
        F.when(~is_zero(_change()), F.to_date(_change())).alias("change_date"),
        is_zero(_rel()).alias("release_open"),
        resolved_release(as_of).alias("release_ts"),
        reject_reason().alias("reject_reason"))


def accepted(resolved: DataFrame) -> DataFrame:
    """Resolved stays that pass validation."""
    return resolved.filter(F.col("reject_reason").isNull())


def valid_stays(stays: DataFrame, as_of: date) -> DataFrame:
    """Stays that pass validation, with dates resolved and zero dates as nulls.

    A release before the arrival is kept here; it yields no days later on.
    """
    return accepted(resolve_stays(stays, as_of)).select(*VALID_COLUMNS)


def rejected_stays(stays: DataFrame, strict: bool = False) -> DataFrame:
    """Stays that cannot be expanded, with the reason; repeats kept.

    With ``strict`` the rows are still returned lazily, but evaluating them raises as soon
    as a change dated before its arrival is met.
    """
    reason = reject_reason()
    if strict:
        reason = F.when(reason == CHANGE_BEFORE_RECEIVE,
                        F.raise_error(F.concat(F.lit("code change before arrival for property "),
                                               F.col("property_number")))).otherwise(reason)
    return (stays.select("property_number", "receiving_date_time", "pickup_code_change_date",
                         reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def open_stays(stays: DataFrame, as_of: date) -> DataFrame:
    """Vehicles still on the lot on ``as_of``: zero release and a real arrival."""
    as_of = as_date(as_of)
    arrival = F.to_date(_recv())
    return (stays.filter(is_zero(_rel()) & ~is_zero(_recv()))
            .select("property_number", arrival.alias("arrival_date"),
                    F.lit(as_of).alias("end_date"),
                    (F.datediff(F.lit(as_of), arrival) + 1).alias("days_on_lot"),
                    "pickup_code", "property_type"))
