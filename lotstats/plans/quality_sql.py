"""Reference SQL (DuckDB dialect) stating what the data-quality jobs return.

Each constant is a complete query over the lot tables registered as views under their
own names, written independently of the DataFrame code in :mod:`lotstats.plans.quality`.
"""

from lotstats.plans.reports_sql import _zero, category_sql, small_sql

ZERO_DATES_SQL = f"""
SELECT receipt_id, {_zero('receiving_date_time')} AS arrival_zero,
       {_zero('pickup_code_change_date')} AS change_zero
FROM vehicle_receiving
"""

HOLD_CODES_SQL = """
SELECT receipt_id, pickup_code,
       COALESCE(pickup_code IN ('111B', '111M', '111N', '111P', '111S', '200P'), FALSE) AS is_hold
FROM vehicle_receiving
"""

BASE_CODES_SQL = """
SELECT receipt_id, pickup_code,
       TRY_CAST(regexp_replace(pickup_code, '[^0-9]', '', 'g') AS INTEGER) AS base_code
FROM vehicle_receiving
"""

CODE_CATEGORIES_SQL = f"SELECT receipt_id, pickup_code, {category_sql('pickup_code')} AS category FROM vehicle_receiving"

SMALL_VEHICLES_SQL = (f"SELECT property_number, property_type, {small_sql('property_type')} AS dirtbike "
                      f"FROM vehicle_identification")

SOURCE_SCAN_SQL = "SELECT * FROM vehicle_receiving WHERE property_number IS NOT NULL"

DEDUP_RECEIPTS_SQL = "SELECT DISTINCT * FROM vehicle_receiving"


def _dups(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, property_number, CAST(sum(n) AS BIGINT) AS rows,
       CAST(count(*) AS BIGINT) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL) g
GROUP BY property_number HAVING sum(n) > 1
"""


DUPLICATE_KEYS_REPORT_SQL = " UNION ALL ".join(
    _dups(t) for t in ("vehicle_receiving", "vehicle_release", "vehicle_identification"))


def _profile(table: str, column: str) -> str:
    exact = f"{column} = TIMESTAMP '1899-12-31 00:00:00'"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE {column} IS NULL) AS nulls,
       count(*) FILTER (WHERE {exact}) AS zero_1899,
       count(*) FILTER (WHERE {column} IS NOT NULL AND {_zero(column)} AND NOT {exact}) AS other_zero,
       count(*) FILTER (WHERE NOT {_zero(column)}) AS real
FROM {table}
"""


SENTINEL_PROFILE_SQL = " UNION ALL ".join([
    _profile("vehicle_receiving", "receiving_date_time"),
    _profile("vehicle_receiving", "pickup_code_change_date"),
    _profile("vehicle_release", "release_date_time")])

UNMATCHED_VEHICLES_SQL = """
WITH k AS (
  SELECT property_number FROM vehicle_receiving UNION SELECT property_number FROM vehicle_release
  UNION SELECT property_number FROM vehicle_identification)
SELECT property_number,
  property_number IN (SELECT property_number FROM vehicle_receiving) AS in_receiving,
  property_number IN (SELECT property_number FROM vehicle_release) AS in_release,
  property_number IN (SELECT property_number FROM vehicle_identification) AS in_identification
FROM k
WHERE NOT (property_number IN (SELECT property_number FROM vehicle_receiving)
       AND property_number IN (SELECT property_number FROM vehicle_release)
       AND property_number IN (SELECT property_number FROM vehicle_identification))
"""

RELEASE_CORRECTIONS_SQL = """
SELECT property_number, count(DISTINCT release_date_time) AS releases,
       min(release_date_time) AS first_release, max(release_date_time) AS last_release,
       max(loaded_at) AS latest_loaded
FROM vehicle_release GROUP BY property_number HAVING count(DISTINCT release_date_time) >= 2
"""

_CANON = "upper(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"

KEY_WHITESPACE_REPORT_SQL = f"""
SELECT property_number, {_CANON.format(c='property_number')} AS normalized,
  property_number IN (SELECT property_number FROM vehicle_release) AS exact_release,
  {_CANON.format(c='property_number')} IN
      (SELECT {_CANON.format(c='property_number')} FROM vehicle_release) AS normalized_release
FROM (SELECT DISTINCT property_number FROM vehicle_receiving) r
WHERE property_number <> {_CANON.format(c='property_number')}
"""

LATE_LOADED_ROWS_SQL = f"""
SELECT DISTINCT receipt_id, property_number, receiving_date_time, loaded_at,
       date_diff('microsecond', receiving_date_time, loaded_at) / 3600000000.0 AS lag_hours
FROM vehicle_receiving
WHERE NOT {_zero('receiving_date_time')}
  AND date_diff('microsecond', receiving_date_time, loaded_at) > 24 * 3600000000
"""

RELEASE_TYPE_MIX_SQL = f"""
SELECT date_trunc('month', CAST(release_date_time AS DATE)) :: DATE AS month,
       {_CANON.format(c='release_type')} AS release_type, count(*) AS releases
FROM (SELECT DISTINCT * FROM vehicle_release) r
WHERE NOT {_zero('release_date_time')} AND year(release_date_time) = 2025
GROUP BY ALL
"""

TOW_COMPANY_ARRIVALS_SQL = f"""
SELECT date_trunc('month', CAST(receiving_date_time AS DATE)) :: DATE AS month, r.tow_company_code,
       any_value(c.company_name) AS company_name, any_value(c.contract_type) AS contract_type,
       count(DISTINCT receipt_id) AS arrivals
FROM vehicle_receiving r LEFT JOIN tow_companies c ON r.tow_company_code = c.tow_company_code
WHERE NOT {_zero('receiving_date_time')} AND year(receiving_date_time) = 2025
GROUP BY 1, 2
"""
