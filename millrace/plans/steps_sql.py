"""DuckDB statements of what the single steps in :mod:`millrace.plans.steps` return."""

from __future__ import annotations

from millrace.plans.signups_sql import ALL_DELIVERED, USERS_ROWS
from millrace.plans.trips_sql import CLASSIFIED_LINES, COGROUPED_DAY_TOTALS, JANUARY_DAY_TOTALS

RECEIVED_MESSAGES = "SELECT message_id, publish_time, payload FROM signup_messages"

POSITIONAL_FIELDS = CLASSIFIED_LINES + "SELECT source_file, line_no, " + ", ".join(
    f"f[{i + 1}] AS f{i}" for i in range(19)
) + " FROM fields WHERE line_no > 1"

SPLIT_FIELDS = CLASSIFIED_LINES + "SELECT source_file, line_no, f AS fields FROM fields WHERE line_no > 1"

DAY_KEYS = CLASSIFIED_LINES + "SELECT source_file, line_no, day FROM trips"

MONTH_TOKENS = CLASSIFIED_LINES + "SELECT source_file, line_no, day, split_part(day, '-', 2) AS month_token FROM trips"

MEASURES = CLASSIFIED_LINES + "SELECT source_file, line_no, distance, fare FROM lines WHERE line_no > 1"

TIMESTAMPS = CLASSIFIED_LINES + "SELECT source_file, line_no, pickup, dropoff FROM lines WHERE line_no > 1"

TRIP_SECONDS = CLASSIFIED_LINES + "SELECT source_file, line_no, trip_seconds, elapsed_seconds FROM trips"

KEYED_MEASURES = CLASSIFIED_LINES + "SELECT day, distance, fare, trip_seconds FROM trips"

JANUARY_TRIPS = CLASSIFIED_LINES + "SELECT source_file, line_no, day FROM january"

MILES_PER_DAY = CLASSIFIED_LINES + "SELECT day, sum(distance) AS miles FROM trips GROUP BY day"

FARE_PER_DAY = CLASSIFIED_LINES + "SELECT day, sum(fare) AS fare_amount FROM trips GROUP BY day"

TIME_PER_DAY = CLASSIFIED_LINES + "SELECT day, CAST(sum(trip_seconds) AS DOUBLE) AS total_time FROM trips GROUP BY day"

PAYLOAD_TEXTS = """
SELECT message_id, try(decode(payload)) IS NOT NULL AS utf8, try(decode(payload)) AS text FROM signup_messages
"""

ENVELOPES = ALL_DELIVERED + """
SELECT message_id, reason,
       CASE WHEN reason IS NULL THEN
            CASE WHEN json_type(doc, '$.results') = 'ARRAY' THEN CAST(json_array_length(doc, '$.results') AS INTEGER)
                 ELSE 0 END END AS users
FROM classified
"""

RECORD_ORDER_LEAVES = ALL_DELIVERED + """
SELECT message_id, CAST(position AS INTEGER) AS position, login_username, first_name, last_name, gender, dob,
       postcode, country, email
FROM elements
"""

REFERENCE_SQL = {
    "message_stream_source": RECEIVED_MESSAGES,
    "delimited_scan": POSITIONAL_FIELDS,
    "split_fields": SPLIT_FIELDS,
    "day_key": DAY_KEYS,
    "month_token": MONTH_TOKENS,
    "cast_measures": MEASURES,
    "parse_timestamps": TIMESTAMPS,
    "trip_seconds": TRIP_SECONDS,
    "key_value_projection": KEYED_MEASURES,
    "month_filter": JANUARY_TRIPS,
    "daily_miles": MILES_PER_DAY,
    "daily_fare": FARE_PER_DAY,
    "daily_total_time": TIME_PER_DAY,
    "cogroup_by_key": COGROUPED_DAY_TOTALS,
    "flatten_cogroup": JANUARY_DAY_TOTALS,
    "decode_payloads": PAYLOAD_TEXTS,
    "parse_envelopes": ENVELOPES,
    "nested_projection": RECORD_ORDER_LEAVES,
    "name_columns": USERS_ROWS,
}
