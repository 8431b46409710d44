"""Reference SQL (DuckDB dialect) stating what the backfill jobs leave in the age table.

Each constant is a complete query over the lot tables registered as views under their own
names, for the default parameters of :mod:`lotstats.plans.backfill`; ``prior_ages`` is the
age table before the run.
"""

from lotstats.plans.params import AS_OF, BACKFILL_END, BACKFILL_START, MONTH_END, MONTH_START
from lotstats.plans.reports_sql import age_fact_sql


def _spine(start, end) -> str:
    return (f"SELECT CAST(d AS DATE) AS date FROM generate_series(TIMESTAMP '{start}', "
            f"TIMESTAMP '{end}', INTERVAL 1 DAY) t(d)")


def pending_sql(start, end, force=False) -> str:
    if force:
        return _spine(start, end)
    return (f"SELECT date FROM ({_spine(start, end)}) s WHERE date NOT IN "
            f"(SELECT date FROM prior_ages WHERE date > DATE '{start}' AND date < DATE '{end}')")


def merged_sql(new_rows: str) -> str:
    """The age table after merging ``new_rows`` (one row per key) by date and vehicle."""
    return f"""
WITH new AS ({new_rows})
SELECT p.date, p.property_id,
       CASE WHEN n.date IS NULL THEN p.vehicle_age ELSE n.vehicle_age END AS vehicle_age,
       CASE WHEN n.date IS NULL THEN p.pickupcode ELSE n.pickupcode END AS pickupcode,
       CASE WHEN n.date IS NULL THEN p.dirtbike ELSE n.dirtbike END AS dirtbike
FROM prior_ages p LEFT JOIN new n ON n.date = p.date AND n.property_id = p.property_id
UNION ALL
SELECT date, property_id, vehicle_age, pickupcode, dirtbike FROM new n
WHERE NOT EXISTS (SELECT 1 FROM prior_ages p WHERE n.date = p.date AND n.property_id = p.property_id)
"""


def backfill_sql(start=BACKFILL_START, end=BACKFILL_END, as_of=AS_OF, force=False, stop_at_empty=False) -> str:
    fact = age_fact_sql(start, end, as_of)
    pending = pending_sql(start, end, force)
    new = f"SELECT * FROM ({fact}) f WHERE date IN ({pending})"
    if stop_at_empty:
        cutoff = (f"SELECT max(date) FROM ({pending}) p "
                  f"WHERE date NOT IN (SELECT DISTINCT date FROM ({fact}) f2)")
        new = f"SELECT * FROM ({new}) n WHERE ({cutoff}) IS NULL OR date > ({cutoff})"
    return merged_sql(new)


POPULATED_DATES_SQL = (f"SELECT DISTINCT date FROM prior_ages "
                       f"WHERE date > DATE '{BACKFILL_START}' AND date < DATE '{BACKFILL_END}'")

MISSING_DATES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY date DESC) AS INTEGER) AS position, date
FROM ({pending_sql(BACKFILL_START, BACKFILL_END)}) p
"""

BACKFILL_INCREMENTAL_SQL = backfill_sql()
BACKFILL_FORCED_SQL = backfill_sql(force=True)
BACKFILL_STOP_AT_EMPTY_SQL = backfill_sql(stop_at_empty=True)
BACKFILL_N_DAYS_SQL = backfill_sql(start="2025-11-01", end="2025-12-31")

UPSERT_AGES_SQL = merged_sql(age_fact_sql(MONTH_START, MONTH_END, AS_OF))

PARTITIONED_WRITE_SQL = f"""
WITH new AS ({age_fact_sql(MONTH_START, MONTH_END, AS_OF)})
SELECT date, property_id, vehicle_age, pickupcode, dirtbike FROM prior_ages
WHERE date NOT IN (SELECT DISTINCT date FROM new)
UNION ALL SELECT * FROM new
"""


def summary_sql(rows: str, quantity_type: str = "INTEGER") -> str:
    return f"""
SELECT date, pickupcode, dirtbike, CAST(count(*) AS {quantity_type}) AS quantity,
       avg(vehicle_age) AS average, CAST(median(vehicle_age) AS DOUBLE) AS medianage
FROM ({rows}) r GROUP BY date, pickupcode, dirtbike
"""


STORED_DAILY_SUMMARY_SQL = summary_sql("SELECT * FROM prior_ages")

SUMMARY_BACKFILL_SQL = summary_sql(
    f"SELECT * FROM ({BACKFILL_INCREMENTAL_SQL}) b "
    f"WHERE date BETWEEN DATE '{BACKFILL_START}' AND DATE '{BACKFILL_END}'")

AGE_TABLE_AUDIT_SQL = f"""
WITH old AS (SELECT * FROM prior_ages WHERE date BETWEEN DATE '2025-07-01' AND DATE '2025-12-31'),
new AS (SELECT * FROM ({age_fact_sql("2025-07-01", "2025-12-31", AS_OF)}) f WHERE date IN (SELECT date FROM old)),
once AS (SELECT date, property_id, count(*) AS n, any_value(vehicle_age) AS a, any_value(pickupcode) AS p, any_value(dirtbike) AS d FROM old GROUP BY ALL),
both_sides AS (SELECT COALESCE(o.date, f.date) AS date, COALESCE(o.property_id, f.property_id) AS property_id,
  CASE WHEN n > 1 THEN 'repeated' WHEN n IS NULL THEN 'missing' WHEN f.date IS NULL THEN 'stale'
       WHEN (a, p, d) IS DISTINCT FROM (vehicle_age, f.pickupcode, f.dirtbike) THEN 'changed' END AS status, a, p, d, vehicle_age, pickupcode, dirtbike
  FROM once o FULL JOIN new f ON o.date = f.date AND o.property_id = f.property_id)
SELECT date, property_id, status, CASE WHEN status <> 'repeated' THEN a END AS stored_age, vehicle_age AS computed_age,
       CASE WHEN status <> 'repeated' THEN p END AS stored_pickupcode, pickupcode AS computed_pickupcode,
       CASE WHEN status <> 'repeated' THEN d END AS stored_dirtbike, dirtbike AS computed_dirtbike
FROM both_sides WHERE status IS NOT NULL
"""
