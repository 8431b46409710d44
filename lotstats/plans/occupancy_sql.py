"""Reference SQL (DuckDB dialect) stating what the occupancy reports return.

Complete queries over the lot tables registered as views under their own names, for the
default parameters of :mod:`lotstats.plans.occupancy`.
"""

from lotstats.plans.params import AS_OF
from lotstats.plans.reports_sql import age_fact_sql, category_sql, resolved_sql, small_sql

_FACT_Q4 = age_fact_sql("2025-10-01", "2025-12-31", AS_OF)
_VALID = f"(SELECT * FROM ({resolved_sql(AS_OF)}) r WHERE reject_reason IS NULL)"
_SPINE_Q4 = ("(SELECT CAST(d AS DATE) AS date FROM generate_series(TIMESTAMP '2025-10-01', "
             "TIMESTAMP '2025-12-31', INTERVAL 1 DAY) t(d))")

DAILY_FLOWS_SQL = f"""
SELECT s.date,
  (SELECT count(*) FROM {_VALID} v WHERE v.arrival_date = s.date) AS arrivals,
  (SELECT count(*) FROM {_VALID} v WHERE NOT v.release_open AND v.release_date = s.date
                                     AND v.release_date >= v.arrival_date) AS releases,
  (SELECT count(DISTINCT property_id) FROM ({_FACT_Q4}) f WHERE f.date = s.date) AS on_lot
FROM {_SPINE_Q4} s
"""

ROLLING_OCCUPANCY_7D_SQL = f"""
WITH daily AS (SELECT date, count(DISTINCT property_id) AS on_lot
               FROM ({age_fact_sql('2025-09-25', '2025-12-31', AS_OF)}) f GROUP BY date),
spine AS (SELECT CAST(d AS DATE) AS date FROM generate_series(TIMESTAMP '2025-09-25',
          TIMESTAMP '2025-12-31', INTERVAL 1 DAY) t(d)),
filled AS (SELECT s.date, COALESCE(d.on_lot, 0) AS on_lot FROM spine s LEFT JOIN daily d USING (date))
SELECT date, on_lot,
  sum(on_lot) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 7.0 AS rolling_mean_7d
FROM filled QUALIFY date >= DATE '2025-10-01'
"""

CATEGORY_SHARE_SQL = f"""
SELECT date, pickupcode, count(*) AS quantity,
       count(*) / sum(count(*)) OVER (PARTITION BY date) AS share
FROM ({_FACT_Q4}) f GROUP BY date, pickupcode
"""

AGE_BAND_COUNTS_SQL = f"""
SELECT date, CASE WHEN vehicle_age <= 7 THEN '1-7' WHEN vehicle_age <= 30 THEN '8-30'
                  WHEN vehicle_age <= 90 THEN '31-90' WHEN vehicle_age <= 365 THEN '91-365' ELSE '366+' END AS band,
       count(*) AS quantity, count(*) FILTER (WHERE dirtbike) AS small
FROM ({_FACT_Q4}) f GROUP BY ALL
"""

_FACT_DAY = age_fact_sql("2025-12-31", "2025-12-31", AS_OF)

LONG_STAY_ALERTS_SQL = (f"SELECT property_id, vehicle_age, pickupcode, dirtbike FROM ({_FACT_DAY}) f "
                        f"WHERE vehicle_age >= 90")

OLDEST_VEHICLES_TOP_SQL = f"""
SELECT pickupcode, CAST(rank AS INTEGER) AS rank, property_id, vehicle_age, dirtbike FROM (
  SELECT *, row_number() OVER (PARTITION BY pickupcode ORDER BY vehicle_age DESC, property_id) AS rank
  FROM ({_FACT_DAY}) f) WHERE rank <= 5
"""

_DWELL = f"""
SELECT {category_sql('pickup_code')} AS category,
       CAST(date_diff('day', arrival_date, release_date) + 1 AS INTEGER) AS dwell_days
FROM {_VALID} v
WHERE NOT release_open AND year(release_date) = 2025 AND release_date >= arrival_date
"""

DWELL_TIME_BY_CATEGORY_SQL = f"""
SELECT category, count(*) AS stays, avg(dwell_days) AS mean_days,
       CAST(median(dwell_days) AS DOUBLE) AS median_days, max(dwell_days) AS max_days
FROM ({_DWELL}) d GROUP BY category
"""

CODE_CHANGE_LAG_SQL = f"""
SELECT {category_sql('original_pickup_code')} AS from_category, {category_sql('pickup_code')} AS to_category,
       count(*) AS changes, avg(date_diff('day', arrival_date, change_date)) AS mean_lag_days,
       count(*) FILTER (WHERE change_date > release_date) AS after_release
FROM {_VALID} v WHERE change_date IS NOT NULL GROUP BY 1, 2
"""

OCCUPANCY_AT_INSTANT_SQL = f"""
SELECT {category_sql("CASE WHEN change_date IS NULL OR pickup_code_change_date <= TIMESTAMP '2025-11-15 12:00:00' THEN pickup_code ELSE original_pickup_code END")} AS category,
       {small_sql('property_type')} AS dirtbike, count(DISTINCT property_number) AS vehicles
FROM {_VALID} v
WHERE receiving_date_time <= TIMESTAMP '2025-11-15 12:00:00' AND TIMESTAMP '2025-11-15 12:00:00' < release_ts
GROUP BY 1, 2
"""

LOT_OCCUPANCY_SQL = f"""
WITH lot_of AS (SELECT property_number AS property_id, min(lot_code) AS lot_code
                FROM vehicle_receiving GROUP BY 1)
SELECT f.date, l.lot_code, count(DISTINCT f.property_id) AS on_lot, any_value(s.capacity) AS capacity,
       count(DISTINCT f.property_id) / any_value(s.capacity) AS utilization
FROM ({_FACT_Q4}) f LEFT JOIN lot_of l USING (property_id) LEFT JOIN storage_lots s ON s.lot_code = l.lot_code
GROUP BY f.date, l.lot_code
"""


LOT_CAPACITY_ALERTS_SQL = f"""
WITH lot_of AS (SELECT property_number AS property_id, min(lot_code) AS lot_code FROM vehicle_receiving GROUP BY 1),
lots AS (SELECT f.date, l.lot_code, count(DISTINCT f.property_id) AS on_lot
         FROM ({age_fact_sql("2025-01-01", "2025-12-31", AS_OF)}) f JOIN lot_of l USING (property_id) GROUP BY ALL),
spaces AS (SELECT *, COALESCE((SELECT sum(spaces) FROM lot_sections s WHERE s.lot_code = lots.lot_code AND usable_from <= lots.date
                               AND (usable_to IS NULL OR usable_to >= lots.date)), 0)::BIGINT AS capacity FROM lots)
SELECT date, lot_code, on_lot, capacity, on_lot / NULLIF(capacity, 0) AS utilization FROM spaces WHERE on_lot * 10 > capacity * 9
"""


def _early(table: str) -> str:
    return f"(SELECT * FROM {table} WHERE loaded_at <= TIMESTAMP '2025-12-01 00:00:00')"


def _fact_with(receiving: str, release: str) -> str:
    return (age_fact_sql("2025-09-01", "2025-12-31", AS_OF)
            .replace("FROM vehicle_receiving r", f"FROM {receiving} r")
            .replace("JOIN vehicle_release l", f"JOIN {release} l"))


LATE_ROW_DATES_SQL = f"""
WITH a AS ({_fact_with('vehicle_receiving', 'vehicle_release')}),
b AS ({_fact_with(_early('vehicle_receiving'), _early('vehicle_release'))}),
da AS (SELECT date, count(*) AS n FROM a GROUP BY date),
db AS (SELECT date, count(*) AS n FROM b GROUP BY date),
diff AS (SELECT DISTINCT date FROM ((SELECT * FROM a EXCEPT ALL SELECT * FROM b)
                                    UNION ALL (SELECT * FROM b EXCEPT ALL SELECT * FROM a)) x)
SELECT diff.date, COALESCE(db.n, 0) AS before_rows, COALESCE(da.n, 0) AS after_rows
FROM diff LEFT JOIN da USING (date) LEFT JOIN db USING (date)
"""

OVERDUE_VEHICLES_SQL = f"""
WITH t AS (SELECT category AS pickupcode, quantile_cont(dwell_days, 0.9) AS threshold_days
           FROM ({_DWELL}) d GROUP BY category)
SELECT property_id, f.pickupcode, dirtbike, vehicle_age, threshold_days, vehicle_age - threshold_days AS days_over
FROM ({_FACT_DAY}) f JOIN t ON f.pickupcode = t.pickupcode
WHERE vehicle_age > threshold_days
"""
