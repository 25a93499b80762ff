"""DuckDB statements of what the trip jobs return.

Each constant is a SELECT over the input tables registered as views under
their own names (``trip_lines``, ``taxi_zones``).  They restate the trip-line
rules independently of the Spark code and are used to check the jobs.
"""

from __future__ import annotations

# Every line labelled header / blank / valid / invalid, with parsed fields.
CLASSIFIED_LINES = r"""
WITH raw AS (
  SELECT source_file, line_no, line,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM trip_lines
),
fields AS (
  SELECT *, string_split(text, ',') AS f FROM raw
),
texts AS (
  SELECT *, len(f) AS n_fields, f[2] AS pu, f[3] AS dr,
         trim(f[5], ' ') AS dist_text, trim(f[11], ' ') AS fare_text,
         trim(f[8], ' ') AS pickup_zone, trim(f[9], ' ') AS dropoff_zone,
         split_part(f[2], ' ', 1) AS day
  FROM fields
),
clock_parts AS (
  SELECT *,
    CASE WHEN regexp_full_match(pu, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
         THEN CAST(string_split_regex(pu, '[- :]') AS INTEGER[]) END AS pp,
    CASE WHEN regexp_full_match(dr, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
         THEN CAST(string_split_regex(dr, '[- :]') AS INTEGER[]) END AS dp
  FROM texts
),
clocks AS (
  SELECT *,
    CASE WHEN pp[1] >= 1 AND pp[2] BETWEEN 1 AND 12 AND pp[4] <= 23 AND pp[5] <= 59 AND pp[6] <= 59
          AND pp[3] BETWEEN 1 AND day(last_day(make_date(pp[1], CASE WHEN pp[2] BETWEEN 1 AND 12 THEN pp[2] ELSE 1 END, 1)))
         THEN make_timestamp(pp[1], pp[2], pp[3], pp[4], pp[5], pp[6]) END AS pickup,
    CASE WHEN dp[1] >= 1 AND dp[2] BETWEEN 1 AND 12 AND dp[4] <= 23 AND dp[5] <= 59 AND dp[6] <= 59
          AND dp[3] BETWEEN 1 AND day(last_day(make_date(dp[1], CASE WHEN dp[2] BETWEEN 1 AND 12 THEN dp[2] ELSE 1 END, 1)))
         THEN make_timestamp(dp[1], dp[2], dp[3], dp[4], dp[5], dp[6]) END AS dropoff,
    CASE WHEN regexp_full_match(dist_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
          AND isfinite(TRY_CAST(dist_text AS DOUBLE)) THEN TRY_CAST(dist_text AS DOUBLE) END AS distance,
    CASE WHEN regexp_full_match(fare_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
          AND isfinite(TRY_CAST(fare_text AS DOUBLE)) THEN TRY_CAST(fare_text AS DOUBLE) END AS fare
  FROM clock_parts
),
labelled AS (
  SELECT *,
    CASE WHEN line_no <= 1 THEN NULL
         WHEN text = '' THEN 'blank'
         WHEN n_fields < 11 THEN 'short'
         WHEN pickup IS NULL THEN 'bad_pickup'
         WHEN dropoff IS NULL THEN 'bad_dropoff'
         WHEN distance IS NULL THEN 'bad_distance'
         WHEN fare IS NULL THEN 'bad_fare' END AS reason
  FROM clocks
),
lines AS (
  SELECT *,
    CASE WHEN line_no <= 1 THEN 'header' WHEN reason IS NULL THEN 'valid'
         WHEN reason = 'blank' THEN 'blank' ELSE 'invalid' END AS kind
  FROM labelled
),
trips AS (
  SELECT source_file, line_no, text, day, pickup, dropoff, distance, fare, pickup_zone, dropoff_zone,
         CAST(epoch(dropoff) - epoch(pickup) AS BIGINT) AS elapsed_seconds,
         CAST(((epoch(dropoff) - epoch(pickup)) % 86400 + 86400) % 86400 AS BIGINT) AS trip_seconds
  FROM lines WHERE kind = 'valid'
),
january AS (
  SELECT * FROM trips WHERE split_part(day, '-', 2) = '01' AND len(string_split(day, '-')) >= 2
)
"""

JANUARY_DAY_TOTALS = CLASSIFIED_LINES + """
SELECT day, sum(distance) AS miles, sum(fare) AS fare_amount, CAST(sum(trip_seconds) AS DOUBLE) AS total_time
FROM january GROUP BY day
"""

FEBRUARY_DAY_TOTALS = CLASSIFIED_LINES + """
SELECT day, sum(distance) AS miles, sum(fare) AS fare_amount, CAST(sum(trip_seconds) AS DOUBLE) AS total_time
FROM trips WHERE split_part(day, '-', 2) = '02' AND len(string_split(day, '-')) >= 2 GROUP BY day
"""

JANUARY_DAY_TOTALS_ELAPSED = CLASSIFIED_LINES + """
SELECT day, sum(distance) AS miles, sum(fare) AS fare_amount, CAST(sum(elapsed_seconds) AS DOUBLE) AS total_time
FROM january GROUP BY day
"""

JANUARY_DAY_TOTALS_IF_ALL_VALID = CLASSIFIED_LINES + """
SELECT day, sum(distance) AS miles, sum(fare) AS fare_amount, CAST(sum(trip_seconds) AS DOUBLE) AS total_time
FROM january WHERE NOT EXISTS (SELECT 1 FROM lines WHERE kind = 'invalid') GROUP BY day
"""

COGROUPED_DAY_TOTALS = CLASSIFIED_LINES + """
SELECT day, [sum(distance)] AS miles, [sum(fare)] AS fare_amount, [CAST(sum(trip_seconds) AS DOUBLE)] AS total_time
FROM trips GROUP BY day
"""

RUNNING_DAY_TOTALS = CLASSIFIED_LINES + """
SELECT day, count(*) AS trips, sum(distance) AS miles, sum(fare) AS fare_amount,
       CAST(sum(trip_seconds) AS DOUBLE) AS total_time
FROM trips GROUP BY day
"""

REJECTED_LINES = CLASSIFIED_LINES + """
SELECT source_file, line_no, line, reason FROM lines WHERE kind IN ('blank', 'invalid')
"""

TYPED_TRIPS = CLASSIFIED_LINES + """
SELECT source_file, line_no, day, pickup, dropoff, distance, fare, trip_seconds, elapsed_seconds FROM trips
"""

JANUARY_DAY_TOTALS_BY_POSITION = r"""
WITH positions AS (
  SELECT source_file, line_no, any_value(line) AS line FROM trip_lines GROUP BY source_file, line_no
)
""" + CLASSIFIED_LINES.replace("FROM trip_lines", "FROM positions").replace("WITH raw AS", ", raw AS") + """
SELECT day, count(*) AS trips, sum(distance) AS miles, sum(fare) AS fare_amount,
       CAST(sum(trip_seconds) AS DOUBLE) AS total_time
FROM january GROUP BY day
"""

MONTH_TOTALS = CLASSIFIED_LINES + """
SELECT split_part(day, '-', 1) || '-' || split_part(day, '-', 2) AS month,
       count(*) AS trips, count(DISTINCT day) AS days, sum(distance) AS miles, sum(fare) AS fare_amount,
       CAST(sum(trip_seconds) AS DOUBLE) AS total_time
FROM trips GROUP BY 1
"""

JANUARY_HOURLY_TOTALS = CLASSIFIED_LINES + """
SELECT day, CAST(hour(pickup) AS INTEGER) AS hour, count(*) AS trips, sum(distance) AS miles,
       sum(fare) AS fare_amount, CAST(sum(trip_seconds) AS DOUBLE) AS total_time
FROM january GROUP BY day, hour(pickup)
"""

ZONE_DAY_TOTALS = CLASSIFIED_LINES + """
SELECT t.day, t.pickup_zone, z.borough, count(*) AS trips, sum(t.distance) AS miles, sum(t.fare) AS fare_amount
FROM trips t LEFT JOIN taxi_zones z ON CAST(z.location_id AS VARCHAR) = t.pickup_zone
GROUP BY t.day, t.pickup_zone, z.borough
"""

JANUARY_BOROUGH_ROLLUP = CLASSIFIED_LINES + """
SELECT CASE GROUPING(z.borough, z.zone) WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' ELSE 'all' END AS level,
       z.borough, z.zone, count(*) AS trips, sum(t.distance) AS miles, sum(t.fare) AS fare_amount
FROM january t LEFT JOIN taxi_zones z ON CAST(z.location_id AS VARCHAR) = t.pickup_zone
GROUP BY ROLLUP (z.borough, z.zone)
"""

LANDING_AUDIT = CLASSIFIED_LINES + """
SELECT source_file, count(*) AS rows, count(DISTINCT line_no) AS line_numbers,
       count(*) FILTER (WHERE kind = 'header') AS header_rows,
       count(*) FILTER (WHERE kind = 'blank') AS blank_rows,
       count(*) FILTER (WHERE kind = 'valid') AS valid_rows,
       count(*) FILTER (WHERE kind = 'invalid') AS invalid_rows,
       count(*) - count(DISTINCT (line_no, line)) AS repeated_rows,
       bool_or(suffix(line, chr(13))) AS crlf
FROM lines GROUP BY source_file
"""

OUT_OF_PERIOD = CLASSIFIED_LINES + """
SELECT source_file, string_split(source_file, '/')[-2] AS file_month, count(*) AS valid_rows,
       count(*) FILTER (WHERE NOT starts_with(day, string_split(source_file, '/')[-2] || '-')) AS out_of_period,
       min(pickup) AS earliest_pickup, max(pickup) AS latest_pickup
FROM trips GROUP BY source_file
"""

REPEATED_TRIP_TEXTS = CLASSIFIED_LINES + """
SELECT text AS line, count(DISTINCT (source_file, line_no)) AS positions, count(*) AS rows
FROM trips GROUP BY text HAVING count(DISTINCT (source_file, line_no)) >= 2
"""

JANUARY_TOP_ZONE_PAIRS = CLASSIFIED_LINES + """
SELECT CAST(row_number() OVER (ORDER BY trips DESC, pickup_zone, dropoff_zone) AS INTEGER) AS rank,
       pickup_zone, dropoff_zone, trips, fare_amount
FROM (SELECT pickup_zone, dropoff_zone, count(*) AS trips, sum(fare) AS fare_amount
      FROM january GROUP BY pickup_zone, dropoff_zone)
ORDER BY rank LIMIT 10
"""

TOP_FARE_DAYS = CLASSIFIED_LINES + """
SELECT CAST(row_number() OVER (ORDER BY fare_amount DESC, day) AS INTEGER) AS rank, day, fare_amount
FROM (SELECT day, sum(fare) AS fare_amount FROM trips GROUP BY day)
ORDER BY rank LIMIT 10
"""

ELAPSED_ANOMALIES = CLASSIFIED_LINES + """
SELECT day, count(*) AS trips,
       count(*) FILTER (WHERE elapsed_seconds < 0) AS negative,
       count(*) FILTER (WHERE elapsed_seconds = 0) AS zero,
       count(*) FILTER (WHERE elapsed_seconds >= 86400) AS over_day,
       CAST(sum(elapsed_seconds - trip_seconds) AS BIGINT) AS lost_seconds
FROM trips GROUP BY day
"""

JANUARY_FARE_LINE = CLASSIFIED_LINES + """
SELECT count(*) AS n, regr_intercept(fare, distance) AS intercept, regr_slope(fare, distance) AS slope,
       regr_r2(fare, distance) AS r2
FROM january WHERE distance > 0 AND distance <= 100 AND fare > 0
"""

REJECT_REASONS_PER_FILE = CLASSIFIED_LINES + """
SELECT source_file, reason, count(*) AS lines FROM lines WHERE kind IN ('blank', 'invalid') GROUP BY 1, 2
"""

TRIPS_UNDER_WAY = CLASSIFIED_LINES + """,
moving AS (SELECT pickup, dropoff FROM trips WHERE elapsed_seconds > 0),
levels AS (
  SELECT moment, sum(sum(change)) OVER (ORDER BY moment) AS under_way
  FROM (SELECT pickup AS moment, 1 AS change FROM moving UNION ALL SELECT dropoff, -1 FROM moving) GROUP BY moment
),
hours AS (SELECT date_trunc('hour', pickup) AS hour, count(*) AS started FROM moving GROUP BY 1),
carried AS (
  SELECT hour, started,
         (SELECT count(*) FROM moving m WHERE m.pickup < h.hour AND m.dropoff > h.hour) AS carried
  FROM hours h
)
SELECT hour, started, carried, CAST(greatest(carried, max(under_way)) AS BIGINT) AS peak
FROM carried JOIN levels ON date_trunc('hour', moment) = hour GROUP BY 1, 2, 3
"""

SHARED_RIDES = CLASSIFIED_LINES + """,
once AS (
  SELECT DISTINCT text, pickup_zone, dropoff_zone, pickup FROM trips WHERE pickup_zone <> '' AND dropoff_zone <> ''
),
flagged AS (
  SELECT *, coalesce(epoch(pickup) - epoch(lag(pickup) OVER w) > 600, true) AS apart
  FROM once WINDOW w AS (PARTITION BY pickup_zone, dropoff_zone ORDER BY pickup, text)
),
chained AS (
  SELECT *, count(*) FILTER (WHERE apart) OVER (PARTITION BY pickup_zone, dropoff_zone ORDER BY pickup, text) AS chain
  FROM flagged
)
SELECT pickup_zone, CAST(sum(n) AS BIGINT) AS trips, CAST(sum(n // 2) AS BIGINT) AS shared_rides
FROM (SELECT pickup_zone, count(*) AS n FROM chained GROUP BY pickup_zone, dropoff_zone, chain) GROUP BY pickup_zone
"""

REFERENCE_SQL = {
    "shareable_trips": SHARED_RIDES,
    "trips_in_progress_hourly": TRIPS_UNDER_WAY,
    "batch_table_append": JANUARY_DAY_TOTALS,
    "text_sink": COGROUPED_DAY_TOTALS,
    "trip_reject_reasons": REJECT_REASONS_PER_FILE,
    "daily_trip_table": JANUARY_DAY_TOTALS,
    "daily_trip_table_for_month": FEBRUARY_DAY_TOTALS,
    "daily_trip_table_elapsed": JANUARY_DAY_TOTALS_ELAPSED,
    "daily_trip_table_strict": JANUARY_DAY_TOTALS_IF_ALL_VALID,
    "daily_trip_export": COGROUPED_DAY_TOTALS,
    "trip_stream_daily_totals": RUNNING_DAY_TOTALS,
    "trip_line_quarantine": REJECTED_LINES,
    "trip_lines_to_table": TYPED_TRIPS,
    "daily_trip_table_dedup": JANUARY_DAY_TOTALS_BY_POSITION,
    "month_trip_totals": MONTH_TOTALS,
    "hourly_trip_totals": JANUARY_HOURLY_TOTALS,
    "zone_daily_trip_totals": ZONE_DAY_TOTALS,
    "borough_trip_rollup": JANUARY_BOROUGH_ROLLUP,
    "landing_file_audit": LANDING_AUDIT,
    "out_of_period_trips": OUT_OF_PERIOD,
    "duplicate_trip_records": REPEATED_TRIP_TEXTS,
    "trip_zone_pair_topk": JANUARY_TOP_ZONE_PAIRS,
    "top_fare_days": TOP_FARE_DAYS,
    "trip_time_anomalies_daily": ELAPSED_ANOMALIES,
    "fare_distance_regression": JANUARY_FARE_LINE,
}
