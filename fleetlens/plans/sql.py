"""Reference SQL (DuckDB dialect) stating what several queries return.

Each constant is a self-contained query over views named like the tables
(`measurements`, `requests`, ...).  The test suite runs them in DuckDB on small
inputs and compares the rows with the Spark queries.  The deduplication text
is exact when each message ID of a device carries one device time, which the
intake guarantees.
"""

# Valid rows that survive deduplication: a TTL chain per (device, ts) in arrival order.
KEPT_ROWS_SQL = """
WITH RECURSIVE v AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, device_id, ts
                               ORDER BY arrival_ts, seq) AS rn
  FROM measurements
  WHERE reading IS NOT NULL AND NOT isnan(reading) AND reading BETWEEN -100 AND 200
),
chain AS (
  SELECT customer_id, device_id, ts, rn, true AS kept, arrival_ts AS last_kept FROM v WHERE rn = 1
  UNION ALL
  SELECT v.customer_id, v.device_id, v.ts, v.rn,
         v.arrival_ts - c.last_kept >= 600000,
         CASE WHEN v.arrival_ts - c.last_kept >= 600000 THEN v.arrival_ts ELSE c.last_kept END
  FROM chain c JOIN v ON v.customer_id = c.customer_id AND v.device_id = c.device_id
                     AND v.ts = c.ts AND v.rn = c.rn + 1
)
SELECT v.uuid, v.customer_id, v.device_id, v.ts, v.api_ingest_ts, v.reading, v.arrival_ts, v.seq
FROM v JOIN chain USING (customer_id, device_id, ts, rn) WHERE chain.kept
"""

# Kept rows with their device-minute statistics and score.
SCORED_SQL = f"""
WITH kept AS ({KEPT_ROWS_SQL}),
w AS (SELECT *, (api_ingest_ts // 60000) * 60000 AS window_start_ms FROM kept)
SELECT customer_id, device_id, window_start_ms, seq, uuid, ts, reading,
       CASE WHEN sd > 0 THEN abs(reading - m) / sd END AS z
FROM (SELECT *, avg(reading) OVER d AS m, stddev_pop(reading) OVER d AS sd
      FROM w WINDOW d AS (PARTITION BY customer_id, device_id, window_start_ms))
"""

DEDUP_MEASUREMENTS_SQL = KEPT_ROWS_SQL

SCORE_READINGS_SQL = SCORED_SQL

DETECT_ANOMALIES_SQL = f"""
SELECT customer_id, device_id, window_start_ms, seq, uuid, ts, reading, z,
       'Device ' || device_id || '@' || customer_id || ', measurement '
       || CAST(round(CAST(reading AS DECIMAL(18,2)), 1) AS VARCHAR) || ' C, time ' || CAST(ts AS VARCHAR)
       AS message
FROM ({SCORED_SQL}) WHERE round(z, 9) > 3
"""

WINDOW_STATS_SQL = f"""
SELECT customer_id, device_id, (api_ingest_ts // 60000) * 60000 AS window_start_ms,
       count(*) AS n, sum(reading) AS total, sum(reading * reading) AS total_sq,
       avg(reading) AS mean, stddev_pop(reading) AS stddev
FROM ({KEPT_ROWS_SQL}) GROUP BY ALL
"""

FILTER_RANGE_SQL = """
SELECT * FROM measurements
WHERE reading IS NOT NULL AND NOT isnan(reading) AND reading BETWEEN -100 AND 200
"""

WINDOW_ASSIGN_SQL = """
SELECT seq, (api_ingest_ts // 60000) * 60000 AS window_start_ms,
       (api_ingest_ts // 60000) * 60000 + 60000 AS window_end_ms
FROM measurements
"""

DEVICE_KEY_SQL = """
SELECT customer_id, device_id, device_id || '@' || customer_id AS device_key, count(*) AS rows
FROM measurements GROUP BY customer_id, device_id
"""

SILENT_DEVICES_SQL = """
SELECT customer_id, device_id, max(api_ingest_ts) AS last_seen_ms,
       (SELECT max(api_ingest_ts) FROM measurements) - max(api_ingest_ts) AS silent_ms,
       count(*) AS rows
FROM measurements GROUP BY customer_id, device_id
"""

TOP_ANOMALOUS_DEVICES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY alerts DESC, customer_id, device_id) AS INTEGER) AS rank,
       customer_id, device_id, alerts
FROM (SELECT customer_id, device_id, count(*) AS alerts FROM ({DETECT_ANOMALIES_SQL}) GROUP BY ALL)
QUALIFY rank <= 10
"""

# Arrival order: rows strictly before (arrival_ts, seq); copies are not before each other.
WATERMARK_PROGRESS_SQL = """
WITH d AS (SELECT DISTINCT seq, arrival_ts, api_ingest_ts FROM measurements),
p AS (SELECT seq, max(api_ingest_ts) OVER (ORDER BY arrival_ts, seq
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
      FROM d)
SELECT m.seq, p.mb AS max_before_ms, p.mb - 5001 AS watermark_ms
FROM measurements m JOIN p USING (seq)
"""

CLASSIFY_LATENESS_SQL = f"""
WITH wm AS (SELECT DISTINCT seq, max_before_ms FROM ({WATERMARK_PROGRESS_SQL})),
k AS (SELECT *, (api_ingest_ts // 60000) * 60000 AS window_start_ms FROM ({KEPT_ROWS_SQL}))
SELECT k.seq, k.customer_id, k.device_id, k.window_start_ms,
       CASE WHEN wm.max_before_ms IS NULL OR wm.max_before_ms < k.window_start_ms + 65000 THEN 'on_time'
            WHEN wm.max_before_ms < k.window_start_ms + 75000 THEN 'late_accepted'
            ELSE 'late_dropped' END AS label
FROM k JOIN wm USING (seq)
"""

LATE_DATA_RATE_SQL = f"""
SELECT window_start_ms, count(*) AS rows,
       count(*) FILTER (WHERE label = 'on_time') AS on_time,
       count(*) FILTER (WHERE label = 'late_accepted') AS late_accepted,
       count(*) FILTER (WHERE label = 'late_dropped') AS late_dropped,
       (count(*) FILTER (WHERE label <> 'on_time'))::DOUBLE / count(*) AS late_share
FROM ({CLASSIFY_LATENESS_SQL}) GROUP BY window_start_ms
"""

# A TTL chain over all feed rows for a given key column (ts or uuid).
_CHAIN_ALL_SQL = """
WITH RECURSIVE v AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, device_id, {key}
                               ORDER BY arrival_ts, seq) AS rn
  FROM measurements
),
chain AS (
  SELECT customer_id, device_id, {key}, rn, true AS kept, arrival_ts AS last_kept FROM v WHERE rn = 1
  UNION ALL
  SELECT v.customer_id, v.device_id, v.{key}, v.rn,
         v.arrival_ts - c.last_kept >= 600000,
         CASE WHEN v.arrival_ts - c.last_kept >= 600000 THEN v.arrival_ts ELSE c.last_kept END
  FROM chain c JOIN v ON v.customer_id = c.customer_id AND v.device_id = c.device_id
                     AND v.{key} = c.{key} AND v.rn = c.rn + 1
)
SELECT v.uuid, v.customer_id, v.device_id, v.ts, v.api_ingest_ts, v.reading, v.arrival_ts, v.seq
FROM v JOIN chain USING (customer_id, device_id, {key}, rn) WHERE chain.kept
"""

DEDUP_BY_DEVICE_TS_SQL = _CHAIN_ALL_SQL.format(key="ts")

DEDUP_BY_UUID_SQL = _CHAIN_ALL_SQL.format(key="uuid")

# Runs of equal consecutive readings per device, in (api_ingest_ts, seq) order.
DETECT_STUCK_SENSORS_SQL = f"""
WITH k AS ({KEPT_ROWS_SQL}),
o AS (SELECT *, lag(reading) OVER (PARTITION BY customer_id, device_id ORDER BY api_ingest_ts, seq) AS prev
      FROM k),
r AS (SELECT *, sum(CASE WHEN prev IS NULL OR prev <> reading THEN 1 ELSE 0 END)
                OVER (PARTITION BY customer_id, device_id ORDER BY api_ingest_ts, seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
      FROM o)
SELECT customer_id, device_id, min(api_ingest_ts) AS run_start_ms, max(api_ingest_ts) AS run_end_ms,
       count(*) AS run_length, min(reading) AS reading
FROM r GROUP BY customer_id, device_id, run HAVING count(*) >= 5
"""

SLIDING_ANOMALIES_SQL = f"""
WITH k AS ({KEPT_ROWS_SQL}),
w AS (SELECT k.*, s.window_start_ms
      FROM k, (SELECT unnest([0, 30000]) AS back) b,
           LATERAL (SELECT (api_ingest_ts // 30000) * 30000 - back AS window_start_ms) s),
z AS (SELECT *, avg(reading) OVER d AS m, stddev_pop(reading) OVER d AS sd
      FROM w WINDOW d AS (PARTITION BY customer_id, device_id, window_start_ms))
SELECT customer_id, device_id, window_start_ms, seq, uuid, reading, abs(reading - m) / sd AS z
FROM z WHERE sd > 0 AND round(abs(reading - m) / sd, 9) > 3
"""

MIN_SAMPLE_ANOMALIES_SQL = f"""
WITH w AS (SELECT *, (api_ingest_ts // 60000) * 60000 AS window_start_ms FROM ({KEPT_ROWS_SQL})),
z AS (SELECT *, count(*) OVER d AS n, avg(reading) OVER d AS m, stddev_pop(reading) OVER d AS sd
      FROM w WINDOW d AS (PARTITION BY customer_id, device_id, window_start_ms))
SELECT customer_id, device_id, window_start_ms, n, seq, uuid, reading, abs(reading - m) / sd AS z
FROM z WHERE n >= 30 AND sd > 0 AND round(abs(reading - m) / sd, 9) > 3
"""

SYSTEMIC_ANOMALY_WINDOWS_SQL = f"""
WITH w AS (SELECT DISTINCT customer_id, device_id, (api_ingest_ts // 60000) * 60000 AS window_start_ms
           FROM ({KEPT_ROWS_SQL})),
d AS (SELECT window_start_ms, count(*) AS devices FROM w GROUP BY ALL),
a AS (SELECT window_start_ms, count(DISTINCT (customer_id, device_id)) AS alerting
      FROM ({DETECT_ANOMALIES_SQL}) GROUP BY ALL)
SELECT window_start_ms, devices, alerting, alerting / devices AS share
FROM d JOIN a USING (window_start_ms) WHERE alerting >= 1 AND alerting / devices >= 0.5
"""

DEVICE_DAILY_SUMMARY_SQL = f"""
WITH s AS (SELECT customer_id, device_id, (api_ingest_ts // 86400000) * 86400000 AS day_start_ms,
                  count(*) AS rows, min(reading) AS min_reading, max(reading) AS max_reading,
                  avg(reading) AS mean_reading
           FROM ({KEPT_ROWS_SQL}) GROUP BY ALL),
a AS (SELECT customer_id, device_id, (window_start_ms // 86400000) * 86400000 AS day_start_ms,
             count(*) AS alerts
      FROM ({DETECT_ANOMALIES_SQL}) GROUP BY ALL)
SELECT s.*, coalesce(a.alerts, 0) AS alerts FROM s LEFT JOIN a USING (customer_id, device_id, day_start_ms)
"""

BLOCK_DEVICES_SQL = """
SELECT customer_id, device_id, count(*) AS rows,
       count(*) FILTER (WHERE reading IS NULL OR isnan(reading) OR reading < -100 OR reading > 200) AS invalid_rows,
       invalid_rows / rows AS invalid_share
FROM measurements GROUP BY ALL
HAVING rows >= 20 AND invalid_share >= 0.2
"""

APPLY_BLOCK_LIST_SQL = """
SELECT * FROM measurements m
WHERE NOT EXISTS (
  SELECT 1 FROM block_list b
  WHERE b.customer_id = m.customer_id AND (b.device_id IS NULL OR b.device_id = m.device_id)
    AND b.blocked_at_ms <= m.api_ingest_ts AND (b.unblocked_at_ms IS NULL OR m.api_ingest_ts < b.unblocked_at_ms))
"""

RATE_LIMIT_SQL = """
SELECT seq, customer_id, (api_ingest_ts // 60000) * 60000 AS minute_start_ms,
       row_number() OVER (PARTITION BY customer_id, (api_ingest_ts // 60000) ORDER BY arrival_ts, seq) AS position,
       position <= 50 AS admitted
FROM measurements
"""

# Tier per tenant: latest catalog version, trimmed and lower-cased; unknown or missing is light.
ROUTE_BY_TIER_SQL = """
WITH t AS (SELECT customer_id, lower(trim(arg_max(tier, updated_at_ms))) AS tier
           FROM tier_catalog GROUP BY customer_id)
SELECT m.seq, m.customer_id,
       CASE WHEN t.tier IN ('heavy', 'medium', 'light') THEN t.tier ELSE 'light' END AS tier,
       'measurements-' || CASE WHEN t.tier IN ('heavy', 'medium', 'light') THEN t.tier ELSE 'light' END AS topic
FROM measurements m LEFT JOIN t USING (customer_id)
"""

TIER_MOVES_SQL = """
WITH h AS (SELECT customer_id, (api_ingest_ts // 3600000) * 3600000 AS hour_start_ms, count(*) AS rows
           FROM measurements GROUP BY ALL),
s AS (SELECT *, rows / sum(rows) OVER (PARTITION BY hour_start_ms) AS share FROM h),
t AS (SELECT *, CASE WHEN share >= 0.05 THEN 'heavy' WHEN share >= 0.01 THEN 'medium' ELSE 'light' END AS tier
      FROM s),
l AS (SELECT *, lag(tier) OVER (PARTITION BY customer_id ORDER BY hour_start_ms) AS from_tier FROM t)
SELECT customer_id, hour_start_ms, from_tier, tier AS to_tier FROM l
WHERE from_tier IS NOT NULL AND from_tier <> tier
"""
