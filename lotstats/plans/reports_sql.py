"""Reference SQL (DuckDB dialect) stating what the report jobs return.

Each constant is a complete query over the lot tables registered as views under their own
names, written independently of the DataFrame code, for the default parameters of the jobs
in :mod:`lotstats.plans.reports`. The tests compare each job with its query.
"""

from lotstats.plans.params import AS_OF, QUARTER_END, QUARTER_START


def _zero(col: str) -> str:
    return f"({col} IS NULL OR {col} < TIMESTAMP '1900-12-31 00:00:00')"


def category_sql(code: str) -> str:
    """Category of a pickup code, as a SQL CASE expression."""
    base = f"TRY_CAST(regexp_replace({code}, '[^0-9]', '', 'g') AS INTEGER)"
    return (f"CASE WHEN {code} IN ('111B', '111M', '111N', '111P', '111S', '200P') THEN 'police_hold' "
            f"ELSE COALESCE(CASE {base} WHEN 111 THEN 'police_action' WHEN 1111 THEN 'police_hold' "
            f"WHEN 112 THEN 'accident' WHEN 113 THEN 'abandoned' WHEN 125 THEN 'scofflaw' "
            f"WHEN 140 THEN 'impound' WHEN 200 THEN 'stolen_recovered' "
            f"WHEN 300 THEN 'commercial_vehicle_restriction' WHEN 1000 THEN 'nocode' END, 'nocode') END")


def small_sql(vehicle_type: str) -> str:
    return f"COALESCE({vehicle_type} IN ('DB', 'SCOT', 'ATV'), FALSE)"


STAY_RECORDS_SQL = """
SELECT r.property_number, r.receiving_date_time, l.release_date_time, r.pickup_code,
       r.pickup_code_change_date, r.original_pickup_code, i.property_type
FROM vehicle_receiving r
JOIN vehicle_release l ON r.property_number = l.property_number
JOIN vehicle_identification i ON r.property_number = i.property_number
"""


def resolved_sql(as_of) -> str:
    """Stay records with resolved dates and a reject reason."""
    return f"""
SELECT *,
  CAST(receiving_date_time AS DATE) AS arrival_date,
  CASE WHEN {_zero('release_date_time')} THEN DATE '{as_of}' ELSE CAST(release_date_time AS DATE) END AS release_date,
  CASE WHEN {_zero('pickup_code_change_date')} THEN NULL ELSE CAST(pickup_code_change_date AS DATE) END AS change_date,
  {_zero('release_date_time')} AS release_open,
  CASE WHEN {_zero('release_date_time')} THEN TIMESTAMP '{as_of} 23:59:59' ELSE release_date_time END AS release_ts,
  CASE WHEN {_zero('receiving_date_time')} THEN 'bad_receive_date'
       WHEN NOT {_zero('pickup_code_change_date')}
            AND CAST(pickup_code_change_date AS DATE) < CAST(receiving_date_time AS DATE)
       THEN 'change_before_receive' END AS reject_reason
FROM ({STAY_RECORDS_SQL}) s
"""


def day_window_sql(start, end, as_of) -> str:
    return (f"receiving_date_time < DATE '{end}' + INTERVAL 1 DAY AND "
            f"(CASE WHEN {_zero('release_date_time')} THEN TIMESTAMP '{as_of} 23:59:59' "
            f"ELSE release_date_time END) >= TIMESTAMP '{start} 00:00:00'")


def segments_sql(valid_from: str, cap: bool = True) -> str:
    first_end = "LEAST(change_date - 1, release_date)" if cap else "change_date - 1"
    return f"""
SELECT property_id, start_date, end_date, code, vehicle_type, days_offset FROM (
  SELECT property_number AS property_id, arrival_date AS start_date,
         CASE WHEN change_date IS NULL THEN release_date ELSE {first_end} END AS end_date,
         CASE WHEN change_date IS NULL THEN pickup_code ELSE original_pickup_code END AS code,
         property_type AS vehicle_type, 0 AS days_offset
  FROM {valid_from}
  UNION ALL
  SELECT property_number, change_date, release_date, pickup_code, property_type,
         CAST(date_diff('day', arrival_date, change_date) AS INTEGER)
  FROM {valid_from} WHERE change_date IS NOT NULL
) WHERE end_date >= start_date
"""


def expand_sql(segments_from: str, start=None, end=None) -> str:
    lo = f"GREATEST(start_date, DATE '{start}')" if start else "start_date"
    hi = f"LEAST(end_date, DATE '{end}')" if end else "end_date"
    return f"""
SELECT CAST(d AS DATE) AS date, property_id,
       CAST(date_diff('day', start_date, CAST(d AS DATE)) + days_offset + 1 AS INTEGER) AS vehicle_age,
       {category_sql('code')} AS pickupcode, {small_sql('vehicle_type')} AS dirtbike
FROM (SELECT *, {lo} AS lo, {hi} AS hi FROM {segments_from}) seg,
     unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS t(d)
WHERE lo <= hi
"""


def vehicle_ages_sql(start=QUARTER_START, end=QUARTER_END, as_of=AS_OF, cap=True, midnight=False) -> str:
    if midnight:
        rel = f"(CASE WHEN {_zero('release_date_time')} THEN TIMESTAMP '{as_of} 23:59:59' ELSE release_date_time END)"
        sm, em = f"TIMESTAMP '{start} 00:00:00'", f"TIMESTAMP '{end} 00:00:00'"
        window = (f"(receiving_date_time BETWEEN {sm} AND {em}) OR ({rel} BETWEEN {sm} AND {em}) "
                  f"OR (receiving_date_time <= {sm} AND {rel} >= {em})")
    else:
        window = day_window_sql(start, end, as_of)
    valid = f"(SELECT * FROM ({resolved_sql(as_of)}) x WHERE reject_reason IS NULL AND ({window}))"
    return expand_sql(f"({segments_sql(valid, cap)})", start, end)


def age_fact_sql(start=QUARTER_START, end=QUARTER_END, as_of=AS_OF) -> str:
    order = ("CASE pickupcode WHEN 'police_action' THEN 1 WHEN 'police_hold' THEN 2 WHEN 'accident' THEN 3 "
             "WHEN 'abandoned' THEN 4 WHEN 'scofflaw' THEN 5 WHEN 'impound' THEN 6 "
             "WHEN 'stolen_recovered' THEN 7 WHEN 'commercial_vehicle_restriction' THEN 8 ELSE 9 END")
    return f"""
SELECT date, property_id, vehicle_age, pickupcode, dirtbike FROM (
  SELECT *, row_number() OVER (PARTITION BY date, property_id
                               ORDER BY {order} DESC, dirtbike ASC, vehicle_age DESC) AS rn
  FROM ({vehicle_ages_sql(start, end, as_of)}) a
) WHERE rn = 1
"""


VEHICLE_AGES_SQL = vehicle_ages_sql()
VEHICLE_AGES_MIDNIGHT_SQL = vehicle_ages_sql(midnight=True)
VEHICLE_AGES_UNCAPPED_SQL = vehicle_ages_sql(cap=False)
AGE_FACT_SQL = age_fact_sql()

DAILY_SUMMARY_SQL = f"""
SELECT date, pickupcode, dirtbike, CAST(count(*) AS INTEGER) AS quantity,
       avg(vehicle_age) AS average, CAST(median(vehicle_age) AS DOUBLE) AS medianage
FROM ({AGE_FACT_SQL}) f GROUP BY date, pickupcode, dirtbike
"""


def _select_resolved(where: str, as_of=AS_OF) -> str:
    rel = (f"CASE WHEN {_zero('release_date_time')} THEN TIMESTAMP '{as_of} 23:59:59' "
           f"ELSE release_date_time END")
    return f"""
SELECT property_number, receiving_date_time, {rel} AS release_date_time, pickup_code,
       pickup_code_change_date, original_pickup_code, property_type
FROM ({STAY_RECORDS_SQL}) s WHERE {where}
"""


STAYS_OVERLAPPING_SQL = _select_resolved(day_window_sql(QUARTER_START, QUARTER_END, AS_OF))

_REL = f"(CASE WHEN {_zero('release_date_time')} THEN TIMESTAMP '{AS_OF} 23:59:59' ELSE release_date_time END)"
STAYS_OVERLAPPING_MIDNIGHT_SQL = _select_resolved(
    f"(receiving_date_time BETWEEN TIMESTAMP '{QUARTER_START}' AND TIMESTAMP '{QUARTER_END}') OR "
    f"({_REL} BETWEEN TIMESTAMP '{QUARTER_START}' AND TIMESTAMP '{QUARTER_END}') OR "
    f"(receiving_date_time <= TIMESTAMP '{QUARTER_START}' AND {_REL} >= TIMESTAMP '{QUARTER_END}')")
STAYS_SINCE_SQL = _select_resolved(f"{_REL} >= TIMESTAMP '2025-12-29 00:00:00'")
STAYS_UNTIL_SQL = _select_resolved("receiving_date_time < TIMESTAMP '2016-01-11 00:00:00'")

OPEN_STAYS_SQL = f"""
SELECT property_number, CAST(receiving_date_time AS DATE) AS arrival_date, DATE '{AS_OF}' AS end_date,
       CAST(date_diff('day', CAST(receiving_date_time AS DATE), DATE '{AS_OF}') + 1 AS INTEGER) AS days_on_lot,
       pickup_code, property_type
FROM ({STAY_RECORDS_SQL}) s
WHERE {_zero('release_date_time')} AND NOT {_zero('receiving_date_time')}
"""

VALID_STAYS_SQL = f"""
SELECT property_number, arrival_date, release_date, change_date, pickup_code, original_pickup_code,
       property_type
FROM ({resolved_sql(AS_OF)}) r WHERE reject_reason IS NULL
"""

REJECTED_STAYS_SQL = f"""
SELECT property_number, receiving_date_time, pickup_code_change_date, reject_reason AS reason
FROM ({resolved_sql(AS_OF)}) r WHERE reject_reason IS NOT NULL
"""

STAY_SEGMENTS_SQL = segments_sql(f"({VALID_STAYS_SQL})")
SEGMENT_DAYS_SQL = expand_sql(f"({STAY_SEGMENTS_SQL})")
SUPPLIED_RECORDS_SQL = SEGMENT_DAYS_SQL

_ROSTER = ("list({'vehicle_age': vehicle_age, 'property_id': property_id} "
           "ORDER BY vehicle_age, property_id)")

DAILY_ROSTERS_SQL = f"""
SELECT date, pickupcode, dirtbike, {_ROSTER} AS vehicles, CAST(count(*) AS INTEGER) AS quantity
FROM ({VEHICLE_AGES_SQL}) a GROUP BY date, pickupcode, dirtbike
"""

ROSTERS_COMBINED_SQL = f"""
SELECT date, pickupcode, dirtbike, {_ROSTER} AS vehicles, CAST(count(*) AS INTEGER) AS quantity
FROM ({vehicle_ages_sql('2025-10-01', '2025-11-15')} UNION ALL {vehicle_ages_sql('2025-11-01', '2025-12-31')}) a
GROUP BY date, pickupcode, dirtbike
"""

_WHOLE_SELECTED = expand_sql(
    f"({segments_sql(f'(SELECT * FROM ({resolved_sql(AS_OF)}) x WHERE reject_reason IS NULL AND '
                     f'({day_window_sql(QUARTER_START, QUARTER_END, AS_OF)}))')})")

ROSTERS_FLATTENED_SQL = _WHOLE_SELECTED

SUMMARY_ROLLUP_SQL = f"""
SELECT CAST(CASE grouping(date, pickupcode, dirtbike) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INTEGER) AS level,
       date, pickupcode, dirtbike, count(*) AS quantity, avg(vehicle_age) AS average,
       CAST(median(vehicle_age) AS DOUBLE) AS medianage
FROM ({AGE_FACT_SQL}) f
GROUP BY ROLLUP (date, pickupcode, dirtbike)
HAVING grouping(date, pickupcode, dirtbike) <> 7
"""

MONTHLY_SUMMARY_SQL = f"""
SELECT month, pickupcode, dirtbike, vehicle_days, distinct_vehicles,
       vehicle_days / (date_diff('day', GREATEST(month, DATE '2025-01-01'),
                                 LEAST(last_day(month), DATE '2025-12-31')) + 1) AS avg_daily_quantity,
       mean_age
FROM (
  SELECT date_trunc('month', date) :: DATE AS month, pickupcode, dirtbike, count(*) AS vehicle_days,
         count(DISTINCT property_id) AS distinct_vehicles, avg(vehicle_age) AS mean_age
  FROM ({age_fact_sql('2025-01-01', '2025-12-31', AS_OF)}) f GROUP BY ALL)
"""

AGES_REPORT_ORDER_SQL = f"""
SELECT row_number() OVER (ORDER BY date,
         CASE pickupcode WHEN 'police_action' THEN 1 WHEN 'police_hold' THEN 2 WHEN 'accident' THEN 3
              WHEN 'abandoned' THEN 4 WHEN 'scofflaw' THEN 5 WHEN 'impound' THEN 6
              WHEN 'stolen_recovered' THEN 7 WHEN 'commercial_vehicle_restriction' THEN 8 ELSE 9 END,
         dirtbike DESC, property_id, vehicle_age) AS position,
       date, property_id, vehicle_age, pickupcode, dirtbike
FROM ({VEHICLE_AGES_SQL}) a
"""


def _bucket_list(name: str, small: bool) -> str:
    col = name + ("_db" if small else "")
    return (f"COALESCE({_ROSTER} FILTER (WHERE pickupcode = '{name}' AND dirtbike = {str(small).upper()}), "
            f"[]) AS {col}")


DAILY_ROSTERS_WIDE_SQL = (
    "SELECT date, "
    + ", ".join(_bucket_list(n, s) for n in ("police_action", "police_hold", "accident", "abandoned", "scofflaw",
                                             "impound", "stolen_recovered", "commercial_vehicle_restriction",
                                             "nocode") for s in (False, True))
    + f" FROM ({_WHOLE_SELECTED}) a GROUP BY date")
