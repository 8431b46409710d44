"""Reference SQL (DuckDB dialect) for the vehicle jobs of :mod:`lotstats.plans.vehicles`.

Complete queries over the lot tables registered as views under their own names. The
components are found with a recursive query that walks every link, a different method
from the label rounds of the DataFrame code.
"""

from lotstats.plans.params import AS_OF, YEAR_END, YEAR_START
from lotstats.plans.reports_sql import STAY_RECORDS_SQL, age_fact_sql, category_sql, resolved_sql

_CLUSTERS = """
WITH RECURSIVE nodes AS (SELECT DISTINCT property_number AS node FROM vehicle_identification),
keys AS (
  SELECT DISTINCT property_number AS node, 'v|' || vin AS k FROM vehicle_identification WHERE vin IS NOT NULL
  UNION SELECT DISTINCT property_number, 'p|' || plate_state || '|' || plate FROM vehicle_identification
  WHERE plate IS NOT NULL),
edges AS (SELECT DISTINCT a.node AS src, b.node AS dst FROM keys a JOIN keys b ON a.k = b.k),
reach(node, other) USING KEY (node, other) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT r.node, e.dst FROM reach r JOIN edges e ON e.src = r.other),
comp AS (SELECT node, min(other) AS cluster_id FROM reach GROUP BY node),
sized AS (SELECT node, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM comp)
"""

VEHICLE_IDENTITY_CLUSTERS_SQL = _CLUSTERS + """
SELECT node AS property_number, cluster_id, cluster_size FROM sized WHERE cluster_size >= 2
"""

REPEAT_TOW_VEHICLES_SQL = _CLUSTERS + """
SELECT COALESCE(s.cluster_id, r.property_number) AS vehicle_id, count(DISTINCT receipt_id) AS tows,
       min(receiving_date_time) AS first_arrival, max(receiving_date_time) AS last_arrival
FROM vehicle_receiving r LEFT JOIN (SELECT * FROM sized WHERE cluster_size >= 2) s ON s.node = r.property_number
WHERE NOT (receiving_date_time IS NULL OR receiving_date_time < TIMESTAMP '1900-12-31')
GROUP BY 1 HAVING count(DISTINCT receipt_id) >= 2
"""

STAY_EPISODES_SQL = f"""
WITH v AS (SELECT property_number, arrival_date, release_date FROM ({resolved_sql(AS_OF)}) r
           WHERE reject_reason IS NULL AND release_date >= arrival_date),
m AS (SELECT *, max(release_date) OVER (PARTITION BY property_number ORDER BY arrival_date, release_date
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM v),
f AS (SELECT *, sum(CASE WHEN seen IS NULL OR arrival_date > seen + 1 THEN 1 ELSE 0 END)
              OVER (PARTITION BY property_number ORDER BY arrival_date, release_date
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep FROM m)
SELECT property_number, min(arrival_date) AS episode_start, max(release_date) AS episode_end,
       count(*) AS stays
FROM f GROUP BY property_number, ep
"""


_RECORD = ("property_number, receiving_date_time, release_date_time, pickup_code, pickup_code_change_date, "
           "original_pickup_code, property_type, lot_code")

STAY_VERSIONS_SQL = f"""
WITH log AS (SELECT *, row({_RECORD}) AS record FROM (SELECT DISTINCT ON (change_seq) * FROM stay_changes)),
steps AS (SELECT *, lag(op) OVER w AS op_before, lag(record) OVER w AS before FROM log WINDOW w AS (PARTITION BY receipt_id ORDER BY change_seq)),
kept AS (SELECT *, lead(changed_at) OVER (PARTITION BY receipt_id ORDER BY change_seq) AS valid_to FROM steps
         WHERE op = 'D' OR op_before IS NULL OR op_before = 'D' OR record IS DISTINCT FROM before)
SELECT receipt_id, change_seq, changed_at AS valid_from, valid_to, {_RECORD} FROM kept WHERE op <> 'D'
"""

STAY_SURVIVAL_SQL = f"""
WITH stays AS (SELECT {category_sql('CASE WHEN change_date > arrival_date THEN original_pickup_code ELSE pickup_code END')} AS category,
                      date_diff('day', arrival_date, release_date) + 1 AS days, release_open
               FROM ({resolved_sql(AS_OF)}) r WHERE reject_reason IS NULL AND release_date >= arrival_date),
ends AS (SELECT category, days, count(*) AS ended FROM stays WHERE NOT release_open GROUP BY ALL),
risks AS (SELECT e.category, e.days, e.ended, (SELECT count(*) FROM stays s WHERE s.category = e.category AND s.days >= e.days) AS at_risk FROM ends e)
SELECT category, days, at_risk, ended, product(1 - ended / at_risk) OVER (PARTITION BY category ORDER BY days) AS still_there FROM risks
"""

_LOGGED_STAYS = f"""
SELECT {_RECORD} FROM (SELECT DISTINCT ON (receipt_id) * FROM stay_changes ORDER BY receipt_id, change_seq DESC)
WHERE op <> 'D' AND property_number IS NOT NULL
"""

AGE_TABLE_STREAM_SQL = age_fact_sql(YEAR_START, YEAR_END).replace(STAY_RECORDS_SQL, _LOGGED_STAYS)
