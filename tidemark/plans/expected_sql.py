"""Expected results as SQL (DuckDB dialect) for queries that plain SQL can state.

Each constant computes the same rows as the query of the same name in
``tidemark.plans.queries`` over views named after the tables. Times are UTC
timestamps without zone. The test suite runs both and compares.
"""

# parse the orders table's text times (yyyy-MM-ddTHH:mm:ss.SSSZ)
_ORDER_TS = "strptime(timestamp, '%Y-%m-%dT%H:%M:%S.%gZ')"
_PUBLISH = "(publish_time AT TIME ZONE 'UTC')"

CURRENT_ORDER_COUNT = "SELECT count(*) AS order_count FROM live_orders"

DISTINCT_ORDER_COUNT = "SELECT count(*) AS order_count, count(DISTINCT id) AS distinct_ids FROM live_orders"

ORDERS_PER_HOUR = f"""
SELECT date_trunc('hour', {_ORDER_TS}) AS hour_start, count(*) AS orders, count(DISTINCT id) AS distinct_ids
FROM live_orders GROUP BY 1"""

DUPLICATE_ORDER_IDS = f"""
SELECT id, count(*) AS copies, count(DISTINCT timestamp) AS distinct_times,
       min({_ORDER_TS}) AS first_time, max({_ORDER_TS}) AS last_time
FROM live_orders GROUP BY id HAVING count(*) >= 2"""

ORDERS_DEDUP_MERGE = f"""
SELECT id, arg_min(timestamp, {_ORDER_TS}) AS timestamp, count(*) AS copies
FROM live_orders GROUP BY id"""

DAILY_ORDER_RUNNING_TOTAL = f"""
SELECT day, orders, sum(orders) OVER (ORDER BY day) AS running_total
FROM (SELECT CAST({_ORDER_TS} AS DATE) AS day, count(*) AS orders FROM live_orders GROUP BY 1)"""

ORDER_HOUR_GAPS = f"""
WITH hours AS (SELECT DISTINCT date_trunc('hour', {_ORDER_TS}) AS h FROM live_orders
               WHERE {_ORDER_TS} > TIMESTAMP '1970-01-01 00:00:00'),
     span AS (SELECT generate_series AS h FROM generate_series(
               (SELECT min(h) FROM hours), (SELECT max(h) FROM hours), INTERVAL 1 HOUR))
SELECT h AS hour_start FROM span WHERE h NOT IN (SELECT h FROM hours)"""

ORDERS_AS_OF = f"""
SELECT TIMESTAMP '2024-02-15 00:00:00' AS as_of, count(*) AS orders, count(DISTINCT id) AS distinct_ids
FROM live_orders WHERE {_ORDER_TS} <= TIMESTAMP '2024-02-15 00:00:00'"""

BACKFILL_DEDUP_UPSERT = """
SELECT id, arg_max(type, (timestamp, type_code)) AS type, arg_max(type_code, (timestamp, type_code)) AS type_code,
       max(timestamp) AS timestamp
FROM backfill_events GROUP BY id"""

BACKFILL_ORDERS_MERGE = """
SELECT id, timestamp FROM live_orders
UNION ALL
SELECT id, strftime(make_timestamp(min(timestamp) * 1000), '%Y-%m-%dT%H:%M:%S.%gZ') AS timestamp
FROM backfill_events WHERE type_code = 0 AND id NOT IN (SELECT id FROM live_orders) GROUP BY id"""

STORE_VOLUME = """
SELECT ordering_key, count(*) AS rows, count(DISTINCT message_id) AS messages,
       count(*) / sum(count(*)) OVER () AS share
FROM order_messages GROUP BY ordering_key"""

TOP_STORES = """
SELECT CAST(row_number() OVER (ORDER BY messages DESC, CAST(ordering_key AS BLOB)) AS INTEGER) AS rank,
       ordering_key, messages
FROM (SELECT ordering_key, count(DISTINCT message_id) AS messages FROM order_messages
      WHERE ordering_key IS NOT NULL GROUP BY ordering_key)
QUALIFY rank <= 10"""

PEAK_MINUTES = f"""
SELECT CAST(minute_start AS DATE) AS day, minute_start, rows FROM (
  SELECT date_trunc('minute', {_PUBLISH}) AS minute_start, count(*) AS rows FROM order_messages GROUP BY 1)
QUALIFY row_number() OVER (PARTITION BY CAST(minute_start AS DATE) ORDER BY rows DESC, minute_start) = 1"""

PUBLISH_RATE = f"""
SELECT date_trunc('minute', {_PUBLISH}) AS minute_start, count(*) AS rows, count(DISTINCT ordering_key) AS stores
FROM order_messages GROUP BY 1"""

HEAVY_STORES = """
SELECT ordering_key, rows AS rows_estimate FROM (
  SELECT ordering_key, count(*) AS rows, sum(count(*)) OVER () AS n FROM order_messages GROUP BY ordering_key)
WHERE ordering_key IS NOT NULL AND rows >= 0.01 * n"""

# archive file names: folder/orders-<start>-<end>-pane-<i>[-last]-<shard>-of-<n>
_FILES = """
SELECT file_name, count(*) AS lines,
       regexp_extract(file_name, '^(.*)/[^/]*$', 1) AS folder,
       strptime(regexp_extract(file_name, 'orders-(\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}\\.\\d{3})Z-', 1),
                '%Y-%m-%dT%H:%M:%S.%g') AS window_start,
       CAST(regexp_extract(file_name, '-pane-(\\d+)', 1) AS INTEGER) AS pane,
       file_name LIKE '%-pane-%-last-%' AS is_last
FROM archive_lines GROUP BY file_name"""

ARCHIVE_OVERCOUNT = f"""
WITH files AS ({_FILES})
SELECT folder, window_start, count(DISTINCT pane) AS panes, sum(lines) AS all_lines,
       arg_max(lines, pane) AS latest_lines, arg_max(is_last, pane) AS has_last
FROM files GROUP BY folder, window_start"""

ARCHIVE_MISSING_WINDOWS = f"""
WITH files AS ({_FILES}),
     span AS (SELECT folder, min(window_start) AS lo, max(window_start) AS hi FROM files GROUP BY folder),
     hours AS (SELECT folder, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS window_start FROM span)
SELECT folder, window_start FROM hours
WHERE (folder, window_start) NOT IN (SELECT (folder, window_start) FROM files)"""

COMPACT_ARCHIVE = f"""
WITH files AS ({_FILES}),
     keep AS (SELECT arg_max(file_name, (pane, file_name)) AS file_name FROM files GROUP BY folder, window_start)
SELECT file_name, line_number, value FROM archive_lines WHERE file_name IN (SELECT file_name FROM keep)"""

_RUN_HOUR = "strptime(date || ' ' || time, '%m/%d/%Y %H:%M')"

REPORT_LATEST_SNAPSHOT = f"""
SELECT type, arg_max(run_hour, (run_hour, count)) AS run_hour, arg_max(count, (run_hour, count)) AS count
FROM (SELECT type, {_RUN_HOUR} AS run_hour, count FROM type_reports) GROUP BY type"""

REPORT_DELTAS = f"""
SELECT type, run_hour, count, lag(run_hour) OVER w AS previous_hour, count - lag(count) OVER w AS delta
FROM (SELECT type, {_RUN_HOUR} AS run_hour, max(count) AS count FROM type_reports GROUP BY 1, 2)
WINDOW w AS (PARTITION BY type ORDER BY run_hour)"""

_RFC = "\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?"

TIMESTAMP_ATTRIBUTE_FORMATS = f"""
WITH a AS (SELECT attributes['timestamp'] AS t, map_contains(attributes, 'timestamp') AS has FROM order_messages),
     c AS (SELECT t, CASE
        WHEN NOT has THEN 'missing'
        WHEN regexp_full_match(t, '-?[0-9]+') THEN 'epoch_ms'
        WHEN regexp_full_match(t, '{_RFC}Z')
             AND try_strptime(substr(t, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL THEN 'rfc3339_utc'
        WHEN regexp_full_match(t, '{_RFC}[+-]\\d{{2}}:\\d{{2}}')
             AND try_strptime(substr(t, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
             AND CAST(substr(t, length(t) - 4, 2) AS INTEGER) <= 23
             AND CAST(substr(t, length(t) - 1, 2) AS INTEGER) <= 59 THEN 'rfc3339_offset'
        ELSE 'unparseable' END AS format FROM a)
SELECT format,
       CASE WHEN format LIKE 'rfc3339%' THEN CAST(length(regexp_extract(t, '\\.(\\d+)', 1)) AS INTEGER) END
         AS frac_digits,
       count(*) AS rows
FROM c GROUP BY 1, 2"""

# white space as Java regular expressions define it
_WS = "[ \\t\\n\\x0B\\f\\r]"

ORDER_ID_AUDIT = f"""
SELECT class, count(*) AS rows, count(DISTINCT id) AS distinct_ids FROM (
  SELECT id, CASE
    WHEN length(id) = 0 THEN 'empty'
    WHEN regexp_matches(id, '^{_WS}') OR regexp_matches(id, '{_WS}$') THEN 'padded'
    WHEN regexp_matches(id, '[^\\x00-\\x7F]') THEN 'non_ascii'
    WHEN length(id) > 64 THEN 'long'
    WHEN regexp_full_match(id, '[0-9a-f]{{8}}-[0-9a-f]{{4}}-[0-9a-f]{{4}}-[0-9a-f]{{4}}-[0-9a-f]{{12}}') THEN 'uuid'
    WHEN regexp_full_match(id, '[0-9a-fA-F]{{8}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{12}}')
      THEN 'upper_uuid'
    ELSE 'other' END AS class
  FROM live_orders) GROUP BY class"""

REDELIVERY_DEDUP = """
SELECT message_id, any_value(publish_time) AS publish_time, any_value(ordering_key) AS ordering_key,
       any_value(data) AS data, any_value(attributes) AS attributes, count(*) AS deliveries
FROM order_messages GROUP BY message_id"""

BY_QUERY = {
    "orders_dedup_merge": ORDERS_DEDUP_MERGE,
    "backfill_dedup_upsert": BACKFILL_DEDUP_UPSERT,
    "backfill_orders_merge": BACKFILL_ORDERS_MERGE,
    "store_volume": STORE_VOLUME,
    "top_stores": TOP_STORES,
    "peak_minutes": PEAK_MINUTES,
    "stream_publish_rate": PUBLISH_RATE,
    "approx_heavy_stores": HEAVY_STORES,
    "archive_overcount": ARCHIVE_OVERCOUNT,
    "archive_missing_windows": ARCHIVE_MISSING_WINDOWS,
    "compact_archive": COMPACT_ARCHIVE,
    "timestamp_attribute_formats": TIMESTAMP_ATTRIBUTE_FORMATS,
    "redelivery_dedup": REDELIVERY_DEDUP,
}
