"""DuckDB statements of what the signup jobs return.

Each constant is a SELECT over the input tables registered as views under
their own names (``signup_messages``, ``site_users``).  They restate the
message rules with DuckDB's own JSON functions and are used to check the
jobs.
"""

from __future__ import annotations

USER_LEAVES = """
    u->>'$.login.username' AS login_username, u->>'$.name.first' AS first_name,
    u->>'$.name.last' AS last_name, u->>'$.gender' AS gender, u->>'$.dob.date' AS dob,
    u->>'$.location.country' AS country, u->>'$.location.postcode' AS postcode, u->>'$.email' AS email"""

USER_COLUMNS = "login_username, first_name, last_name, gender, dob, country, postcode, email"


def decoded(source: str) -> str:
    """CTEs ``classified`` (one row per delivered row with ``reason``) and
    ``elements`` (one row per user element of a valid row) over ``source``."""
    return f"""
WITH texts AS (
  SELECT message_id, publish_time, payload, try(decode(payload)) AS text FROM {source}
),
docs AS (
  SELECT *, CASE WHEN text IS NOT NULL AND json_valid(text) THEN json(text) END AS doc FROM texts
),
shaped AS (
  SELECT *,
    doc IS NOT NULL AND json_type(doc) = 'OBJECT' AND json_exists(doc, '$.results') AS has_results,
    CASE WHEN doc IS NOT NULL AND json_type(doc) = 'OBJECT' AND json_exists(doc, '$.results')
         THEN json_type(doc, '$.results') END AS results_type
  FROM docs
),
arrays AS (
  SELECT *,
    results_type = 'ARRAY' OR (results_type = 'OBJECT' AND len(json_keys(doc, '$.results')) = 0) AS is_array
  FROM shaped
),
classified AS (
  SELECT message_id, publish_time, payload, doc,
    CASE WHEN text IS NULL THEN 'not_utf8'
         WHEN doc IS NULL THEN 'not_json'
         WHEN NOT has_results THEN 'no_results'
         WHEN NOT is_array THEN 'results_not_array'
         WHEN results_type = 'ARRAY' AND list_bool_or(list_transform(json_extract(doc, '$.results[*]'), lambda e:
              NOT (json_exists(e, '$.login.username') AND json_exists(e, '$.name.first')
                   AND json_exists(e, '$.name.last') AND json_exists(e, '$.gender')
                   AND json_exists(e, '$.dob.date') AND json_exists(e, '$.location.postcode')
                   AND json_exists(e, '$.location.country') AND json_exists(e, '$.email'))))
         THEN 'bad_user' END AS reason
  FROM arrays
),
positions AS (
  SELECT message_id, publish_time, doc, unnest(range(CAST(json_array_length(doc, '$.results') AS BIGINT))) AS position
  FROM classified WHERE reason IS NULL AND json_type(doc, '$.results') = 'ARRAY'
),
elements AS (
  SELECT message_id, publish_time, position, {USER_LEAVES}
  FROM (SELECT *, json_extract(doc, '$.results[' || position || ']') AS u FROM positions)
)
"""


ALL_DELIVERED = decoded("signup_messages")
ONCE_PER_ID = decoded("(SELECT DISTINCT ON (message_id) * FROM signup_messages)")

USERS_ROWS = ALL_DELIVERED + f"SELECT {USER_COLUMNS} FROM elements"

USERS_ROWS_ONCE_PER_ID = ONCE_PER_ID + f"SELECT {USER_COLUMNS} FROM elements"

USERS_ROWS_IF_ALL_VALID = ALL_DELIVERED + f"""
SELECT {USER_COLUMNS} FROM elements WHERE NOT EXISTS (SELECT 1 FROM classified WHERE reason IS NOT NULL)
"""

DEAD_LETTERS = ALL_DELIVERED + """
SELECT message_id, publish_time, payload, reason FROM classified WHERE reason IS NOT NULL
"""

PUBLISHED_VALUES = "SELECT payload AS value FROM signup_messages"

USERS_FOLDER = ALL_DELIVERED + f"""
SELECT message_id, publish_time, CAST(timezone('UTC', publish_time) AS DATE) AS publish_date, {USER_COLUMNS}
FROM elements
"""

ARCHIVE_ONCE_PER_ID = """
SELECT DISTINCT ON (message_id) message_id, publish_time, payload,
       CAST(timezone('UTC', publish_time) AS DATE) AS publish_date
FROM signup_messages
"""

REPLAYED_SINCE_JAN_20 = decoded(
    "(SELECT DISTINCT ON (message_id) * FROM signup_messages "
    "WHERE publish_time >= TIMESTAMPTZ '2023-01-20 00:00:00+00')"
) + f"SELECT {USER_COLUMNS} FROM elements"

SITE_PLUS_STREAMED = ALL_DELIVERED + f"""
SELECT {USER_COLUMNS} FROM site_users UNION ALL SELECT {USER_COLUMNS} FROM elements
"""

SITE_PLUS_NEW_ROWS = ALL_DELIVERED + f"""
SELECT {USER_COLUMNS} FROM site_users
UNION ALL
(SELECT {USER_COLUMNS} FROM elements EXCEPT SELECT {USER_COLUMNS} FROM site_users)
"""

DISTINCT_SITE_USERS = f"SELECT DISTINCT {USER_COLUMNS} FROM site_users"

_LATEST = ALL_DELIVERED + """,
latest AS (
  SELECT login_username,
         arg_max(struct_pack(first_name, last_name, gender, dob, country, postcode, email, publish_time),
                 struct_pack(publish_time, message_id, position)) AS v,
         count(DISTINCT message_id) AS signups
  FROM elements WHERE login_username IS NOT NULL GROUP BY login_username
)
"""

LATEST_PER_USERNAME = _LATEST + """
SELECT login_username, v.first_name, v.last_name, v.gender, v.dob, v.country, v.postcode, v.email,
       v.publish_time AS last_seen, signups
FROM latest
"""

SITE_USERS_MERGED_WITH_LATEST = _LATEST + f"""
SELECT {USER_COLUMNS} FROM (SELECT DISTINCT {USER_COLUMNS} FROM site_users)
WHERE login_username IS NULL OR login_username NOT IN (SELECT login_username FROM latest)
UNION ALL
SELECT login_username, v.first_name, v.last_name, v.gender, v.dob, v.country, v.postcode, v.email FROM latest
"""

REPEATED_USERNAMES = ALL_DELIVERED + """
SELECT login_username, count(DISTINCT message_id) AS messages, count(*) AS elements,
       min(publish_time) AS first_seen, max(publish_time) AS last_seen, count(DISTINCT email) AS emails
FROM elements WHERE login_username IS NOT NULL
GROUP BY login_username HAVING count(DISTINCT message_id) >= 2
"""

TOP_ACCOUNTS = ALL_DELIVERED + """
SELECT CAST(row_number() OVER (ORDER BY messages DESC, login_username) AS INTEGER) AS rank, login_username, messages
FROM (SELECT login_username, count(DISTINCT message_id) AS messages FROM elements
      WHERE login_username IS NOT NULL GROUP BY login_username)
ORDER BY rank LIMIT 10
"""

NEW_USERNAMES_PER_DAY = ALL_DELIVERED + """,
named AS (
  SELECT login_username, CAST(timezone('UTC', publish_time) AS DATE) AS day FROM elements
  WHERE login_username IS NOT NULL
),
firsts AS (SELECT login_username, min(day) AS first_day FROM named GROUP BY login_username),
per_day AS (
  SELECT n.day, n.login_username,
         n.day = f.first_day AND n.login_username NOT IN
           (SELECT login_username FROM site_users WHERE login_username IS NOT NULL) AS is_new
  FROM (SELECT DISTINCT day, login_username FROM named) n JOIN firsts f USING (login_username)
)
SELECT p.day, count(*) FILTER (WHERE is_new) AS new_users, count(*) FILTER (WHERE NOT is_new) AS returning_users,
       e.elements
FROM per_day p JOIN (SELECT day, count(*) AS elements FROM named GROUP BY day) e USING (day)
GROUP BY p.day, e.elements
"""

NULL_PROFILE = ALL_DELIVERED + ",\nlong AS (\n" + "\n  UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {c} AS value FROM elements" for c in USER_COLUMNS.split(", ")
) + """
)
SELECT "column", count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(value, '[ \\t\\n\\r\\f\\v]*')) AS blanks,
       count(DISTINCT value) AS distinct_values
FROM long GROUP BY "column"
"""

HOURLY_COUNTRY_COUNTS = ALL_DELIVERED + """
SELECT to_timestamp(floor(epoch(publish_time) / 3600) * 3600) AS window_start, country,
       count(*) AS users, count(DISTINCT message_id) AS messages
FROM elements GROUP BY 1, 2
"""

ATTRIBUTE_VERSIONS = ALL_DELIVERED + """,
named AS (
  SELECT DISTINCT ON (message_id, position) * FROM elements WHERE login_username IS NOT NULL
),
flagged AS (
  SELECT *, lag(struct_pack(first_name, last_name, gender, dob, country, postcode, email))
              OVER (PARTITION BY login_username ORDER BY publish_time, message_id, position) AS prev,
            row_number() OVER (PARTITION BY login_username ORDER BY publish_time, message_id, position) AS rn
  FROM named
),
starts AS (
  SELECT * FROM flagged
  WHERE rn = 1 OR prev IS DISTINCT FROM struct_pack(first_name, last_name, gender, dob, country, postcode, email)
)
SELECT login_username,
       CAST(row_number() OVER w AS INTEGER) AS version,
       first_name, last_name, gender, dob, country, postcode, email,
       publish_time AS valid_from, lead(publish_time) OVER w AS valid_to,
       lead(publish_time) OVER w IS NULL AS is_current
FROM starts
WINDOW w AS (PARTITION BY login_username ORDER BY publish_time, message_id, position)
"""

REJECT_REASONS_PER_DAY = ALL_DELIVERED + """
SELECT CAST(timezone('UTC', publish_time) AS DATE) AS day, reason, count(*) AS messages
FROM classified WHERE reason IS NOT NULL GROUP BY 1, 2
"""

JSON_PATH_TYPES = ALL_DELIVERED + """,
nodes AS (
  SELECT t.fullkey, t.type
  FROM positions p, json_tree(json_extract(p.doc, '$.results[' || p.position || ']')) t
  WHERE t.fullkey <> '$' AND NOT contains(t.fullkey, '[')
)
SELECT substr(fullkey, 3) AS path,
       CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type = 'BOOLEAN' THEN 'boolean'
            WHEN type = 'NULL' THEN 'null' WHEN type = 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
       count(*) AS elements
FROM nodes WHERE type <> 'OBJECT' GROUP BY 1, 2
"""

EMAIL_CLUSTERS = ALL_DELIVERED.replace("WITH texts AS", "WITH RECURSIVE texts AS", 1) + r""",
user_rows AS (
  SELECT login_username AS u, email FROM elements
  UNION ALL SELECT login_username, email FROM site_users
),
nodes AS (SELECT DISTINCT u FROM user_rows WHERE u IS NOT NULL),
links AS (
  SELECT DISTINCT u, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS e FROM user_rows
  WHERE u IS NOT NULL AND email IS NOT NULL AND regexp_replace(email, '^\s+|\s+$', '', 'g') <> ''
),
pairs AS (SELECT DISTINCT a.u AS a, b.u AS b FROM links a JOIN links b USING (e)),
reach(a, b) AS (
  SELECT a, b FROM pairs
  UNION
  SELECT r.a, p.b FROM reach r JOIN pairs p ON r.b = p.a
)
SELECT n.u AS login_username, coalesce(min(r.b), n.u) AS cluster_id,
       greatest(count(DISTINCT r.b), 1) AS cluster_size
FROM nodes n LEFT JOIN reach r ON r.a = n.u
GROUP BY n.u
"""

UNEQUAL_USERS_ROWS = ALL_DELIVERED + f"""
SELECT {USER_COLUMNS}, CAST(sum(m) AS BIGINT) AS in_messages, CAST(sum(t) AS BIGINT) AS in_table
FROM (SELECT {USER_COLUMNS}, 1 AS m, 0 AS t FROM elements
      UNION ALL SELECT {USER_COLUMNS}, 0, 1 FROM site_users)
GROUP BY {USER_COLUMNS} HAVING sum(m) <> sum(t)
"""

CUSTOMERS_PER_SEGMENT = f"""
WITH customers AS (
  SELECT lower(regexp_replace(country, '^\\s+|\\s+$', '', 'g')) AS country, gender,
         CASE WHEN regexp_full_match(left(dob, 4), '[0-9]{{4}}')
              THEN CAST(left(dob, 4) AS INT) // 10 * 10 END AS birth_decade,
         login_username
  FROM ({SITE_USERS_MERGED_WITH_LATEST}) WHERE login_username IS NOT NULL
)
SELECT country, gender, birth_decade, count(DISTINCT login_username) AS customers,
       count(DISTINCT login_username) FILTER (
         login_username NOT IN (SELECT login_username FROM site_users WHERE login_username IS NOT NULL)
       ) AS new_customers
FROM customers GROUP BY country, gender, birth_decade
"""

GOLDEN_RECORDS = ALL_DELIVERED + r""",
user_rows AS (
  SELECT login_username, unnest([
    {'a': 'first_name', 'v': first_name}, {'a': 'last_name', 'v': last_name}, {'a': 'gender', 'v': gender},
    {'a': 'dob', 'v': dob}, {'a': 'country', 'v': lower(country)}, {'a': 'postcode', 'v': postcode},
    {'a': 'email', 'v': lower(email)}]) AS pair
  FROM (SELECT """ + USER_COLUMNS + " FROM elements UNION ALL SELECT " + USER_COLUMNS + r""" FROM site_users)
),
votes AS (
  SELECT cluster_id, cluster_size, pair.a AS a, nullif(regexp_replace(pair.v, '^\s+|\s+$', '', 'g'), '') AS v, count(*) AS n
  FROM user_rows JOIN (""" + EMAIL_CLUSTERS + """) USING (login_username) GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cluster_id, a ORDER BY v IS NULL, n DESC, v) AS place FROM votes
)
SELECT cluster_id, cluster_size AS accounts, CAST(sum(n) FILTER (WHERE a = 'dob') AS BIGINT) AS source_rows,
       """ + ", ".join(f"max(v) FILTER (WHERE a = '{c}' AND place = 1) AS {c}" for c in USER_COLUMNS.split(", ")[1:]) + """
FROM ranked GROUP BY cluster_id, cluster_size
"""

SIGNUP_BURSTS = ALL_DELIVERED + """,
signups AS (
  SELECT DISTINCT login_username, message_id, publish_time FROM elements WHERE login_username IS NOT NULL
),
flagged AS (
  SELECT *, coalesce(publish_time - lag(publish_time) OVER w >= INTERVAL 30 MINUTE, true) AS apart
  FROM signups WINDOW w AS (PARTITION BY login_username ORDER BY publish_time, message_id)
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE apart) OVER (PARTITION BY login_username ORDER BY publish_time, message_id) AS burst
  FROM flagged
)
SELECT login_username, min(publish_time) AS started, max(publish_time) AS ended, count(*) AS signups
FROM numbered GROUP BY login_username, burst HAVING count(*) >= 2
"""

REFERENCE_SQL = {
    "customer_golden_records": GOLDEN_RECORDS,
    "signup_bursts": SIGNUP_BURSTS,
    "users_table_reconcile": UNEQUAL_USERS_ROWS,
    "customer_segments": CUSTOMERS_PER_SEGMENT,
    "signup_ingest_json_channel": USERS_ROWS,
    "payload_schema_profile": JSON_PATH_TYPES,
    "user_identity_clusters": EMAIL_CLUSTERS,
    "signup_reject_reasons_daily": REJECT_REASONS_PER_DAY,
    "signup_ingest": USERS_ROWS,
    "signup_backfill": USERS_ROWS,
    "stream_table_append": USERS_ROWS,
    "table_create_if_needed": USERS_ROWS,
    "signup_dedup_ingest": USERS_ROWS_ONCE_PER_ID,
    "signup_ingest_fail_fast": USERS_ROWS_IF_ALL_VALID,
    "signup_quarantine": DEAD_LETTERS,
    "message_publish": PUBLISHED_VALUES,
    "signup_users_folder": USERS_FOLDER,
    "message_archive_once": ARCHIVE_ONCE_PER_ID,
    "message_replay_from_archive": REPLAYED_SINCE_JAN_20,
    "users_table_append": SITE_PLUS_STREAMED,
    "users_insert_new_rows": SITE_PLUS_NEW_ROWS,
    "site_users_dedup": DISTINCT_SITE_USERS,
    "users_latest": LATEST_PER_USERNAME,
    "users_latest_stream": LATEST_PER_USERNAME,
    "users_upsert": SITE_USERS_MERGED_WITH_LATEST,
    "username_repeat_report": REPEATED_USERNAMES,
    "top_signup_accounts": TOP_ACCOUNTS,
    "new_usernames_daily": NEW_USERNAMES_PER_DAY,
    "users_null_profile": NULL_PROFILE,
    "signup_counts_hourly_stream": HOURLY_COUNTRY_COUNTS,
    "users_history_scd2": ATTRIBUTE_VERSIONS,
}
