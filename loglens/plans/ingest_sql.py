"""Reference SQL (DuckDB dialect) for the producer and consumer jobs.

Zip archives cannot be opened in SQL, so the archive jobs are checked by
round trips in the tests instead.
"""

from loglens.plans.access_sql import parse_lines_fragment

# Message values split into lines: end markers skipped, one trailing CR removed
# per piece, empty pieces dropped, 1-based index among the kept lines.
MESSAGE_LINES_CTE = r"""
WITH m AS (
    SELECT "partition", "offset", decode(key) AS key, decode(value) AS text
    FROM log_messages WHERE key IS NULL OR decode(key) <> 'Stop'
), pieces AS (
    SELECT "partition", "offset", key,
        list_filter(list_transform(string_split(text, chr(10)),
                                   lambda p: regexp_replace(p, '\r$', '')),
                    lambda p: p <> '') AS lines
    FROM m
), lines AS (
    SELECT "partition", "offset", generate_subscripts(lines, 1)::INTEGER AS line_index, key,
        unnest(lines) AS line
    FROM pieces
)
"""

DECODE_MESSAGES_SQL = MESSAGE_LINES_CTE + """
SELECT "partition", "offset", line_index, key, line FROM lines
"""

MESSAGE_STREAM_TO_PARQUET_SQL = (
    MESSAGE_LINES_CTE
    + ', src AS (SELECT "partition", "offset", line_index, line AS value FROM lines),'
    + parse_lines_fragment('"partition", "offset", line_index')
    + """
SELECT "partition", "offset", line_index, host, ts, method, endpoint, protocol, status, content_size
FROM parsed
""")

LOG_FILE_TO_TOPIC_SQL = """
WITH lines AS (
    SELECT DISTINCT file_name, line_no, coalesce(value, '') AS value FROM access_lines
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS pos FROM lines
)
SELECT file_name, min(line_no)::BIGINT AS first_line, max(line_no)::BIGINT AS last_line,
    count(*)::INTEGER AS line_count, CAST(max(line_no) AS VARCHAR) AS key,
    encode(string_agg(value || chr(10), '' ORDER BY line_no)) AS value
FROM numbered GROUP BY file_name, (pos - 1) // 1000
"""

JSON_RECORDS_CTE = r"""
WITH valid AS (
    SELECT batch_time, value FROM json_records
    WHERE CASE WHEN json_valid(value) THEN json_type(value::JSON) = 'OBJECT' ELSE false END
), fields AS (
    SELECT batch_time,
        json_extract_string(value, '$.host') AS host,
        json_extract_string(value, '$.timestamp') AS timestamp,
        json_extract_string(value, '$.method') AS method,
        json_extract_string(value, '$.endpoint') AS endpoint,
        json_extract_string(value, '$.protocol') AS protocol,
        json_extract_string(value, '$.status') AS status_txt,
        json_extract_string(value, '$.content_size') AS size_txt
    FROM valid
), typed AS (
    SELECT *,
        regexp_extract(timestamp, '^([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}) [+-][0-9]{4}$', 1) AS t
    FROM fields
), records AS (
    SELECT batch_time, host, timestamp,
        CASE WHEN t <> ''
              AND substr(t, 4, 3) IN ('Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec')
              AND TRY_CAST(substr(t, 13, 2) AS INT) <= 23
              AND TRY_CAST(substr(t, 16, 2) AS INT) <= 59
              AND TRY_CAST(substr(t, 19, 2) AS INT) <= 59
             THEN try_strptime(t, '%d/%b/%Y:%H:%M:%S') END AS ts,
        method, endpoint, protocol,
        CASE WHEN regexp_full_match(status_txt, '[0-9]+') THEN TRY_CAST(status_txt AS INTEGER) END AS status,
        CASE WHEN regexp_full_match(size_txt, '[0-9]+') THEN TRY_CAST(size_txt AS BIGINT) END AS content_size
    FROM typed
)
"""

PARSE_JSON_RECORDS_SQL = JSON_RECORDS_CTE + """
SELECT batch_time, host, timestamp, ts, method, endpoint, protocol, status, content_size FROM records
"""

JSON_STREAM_TO_SINKS_SQL = JSON_RECORDS_CTE + """
SELECT batch_time, host, ts, method, endpoint, protocol, status, content_size,
    CAST(ts AS DATE) AS date, year(ts)::INTEGER AS year, month(ts)::INTEGER AS month,
    day(ts)::INTEGER AS day, hour(ts)::INTEGER AS hour, minute(ts)::INTEGER AS minute,
    second(ts)::INTEGER AS second, dayname(ts) AS day_of_week
FROM records
"""

QUARANTINED_JSON_RECORDS_SQL = """
SELECT batch_time, value FROM json_records
WHERE NOT coalesce(CASE WHEN json_valid(value) THEN json_type(value::JSON) = 'OBJECT' ELSE false END, false)
"""

PARSE_SERVER_LINES_SQL = MESSAGE_LINES_CTE + r"""
, f AS (
    SELECT "partition", "offset", line_index, line,
        regexp_extract(line, '^([^ ]*) ', 1) AS host,
        regexp_extract(line, '^[^"]*"([^"]*)"', 1) AS req,
        regexp_extract(line, '\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}) [+-][0-9]{4}\]', 1) AS t
    FROM lines
), r AS (
    SELECT *, regexp_extract(req, '^([^ ]+) ([^ ]+)(?: ([^ ]+))?$', ['method', 'endpoint', 'protocol']) AS p FROM f
)
SELECT "partition", "offset", line_index,
    CASE WHEN translate(host, '0123456789', '') = '...' AND length(host) >= 7 THEN host ELSE '' END AS ip_address,
    substr(t, 8, 4) AS year, substr(t, 4, 3) AS month, substr(t, 1, 2) AS day,
    substr(t, 13, 2) AS hour, substr(t, 16, 2) AS minute,
    p.method AS method, p.endpoint AS endpoint,
    CASE WHEN starts_with(p.protocol, 'HTTP/') THEN substr(p.protocol, 6) ELSE '' END AS http_version,
    regexp_extract(line, '^[^"]*"[^"]*" ([0-9]{3})', 1) AS response_code,
    regexp_extract(line, '^[^"]*"[^"]*" [0-9]{3} ([0-9]+)', 1) AS bytes
FROM r
"""

# Parsed lines with their text, each redelivered message once.
SINGLE_DELIVERIES_CTE = MESSAGE_LINES_CTE.replace("FROM log_messages", """FROM (
        SELECT * FROM log_messages
        QUALIFY row_number() OVER (PARTITION BY topic, "partition", key, value ORDER BY "offset") = 1
    )""") + ", src AS (SELECT line AS value FROM lines)," + parse_lines_fragment("value")

BROKEN_LINKS_SQL = SINGLE_DELIVERIES_CTE + r"""
, linked AS (
    SELECT *, regexp_extract(value, '^[^"]*"[^"]*" [0-9]{3} ([0-9]+|-) "([^"]*)"', 2) AS referrer
    FROM parsed WHERE status = 404
)
SELECT endpoint, referrer, count(*)::BIGINT AS requests, max(ts) AS last_seen
FROM linked WHERE referrer NOT IN ('', '-') GROUP BY endpoint, referrer
"""

TOPIC_TRAFFIC_BY_HOUR_SQL = SINGLE_DELIVERIES_CTE + """
SELECT date_trunc('hour', ts) AS hour_start, count(*)::BIGINT AS requests,
    count(*) FILTER (status = 404)::BIGINT AS not_found,
    count(*) FILTER (status BETWEEN 500 AND 599)::BIGINT AS server_errors
FROM parsed WHERE ts IS NOT NULL AND status IS NOT NULL GROUP BY hour_start
"""

ERRORS_ON_BOTH_FEEDS_SQL = "WITH requests AS (SELECT 1 AS topic, 0 AS json, * FROM (" + SINGLE_DELIVERIES_CTE + """
    SELECT ts, endpoint, status FROM parsed) UNION ALL SELECT 0, 1, * FROM (""" + JSON_RECORDS_CTE + """
    SELECT ts, endpoint, status FROM records)
)
SELECT date_trunc('hour', ts) AS hour_start, endpoint, sum(topic)::BIGINT AS topic_errors, sum(json)::BIGINT AS json_errors
FROM requests WHERE ts IS NOT NULL AND endpoint <> '' AND (status = 404 OR status BETWEEN 500 AND 599)
GROUP BY hour_start, endpoint HAVING sum(topic) > 0 AND sum(json) > 0
"""

AGENT_TRAFFIC_SQL = SINGLE_DELIVERIES_CTE + r"""
, sent AS (
    SELECT *, regexp_extract(value, '^[^"]*"[^"]*" [0-9]{3} ([0-9]+|-) "[^"]*" "([^"]*)"', 2) AS agent
    FROM parsed WHERE status IS NOT NULL
)
SELECT agent, count(*)::BIGINT AS requests, count(DISTINCT host)::BIGINT AS hosts,
    coalesce(sum(content_size), 0)::BIGINT AS bytes, count(*) FILTER (status = 404)::BIGINT AS not_found,
    count(*) FILTER (status BETWEEN 500 AND 599)::BIGINT AS server_errors,
    count(DISTINCT host) FILTER (string_split(endpoint, '?')[1] = '/robots.txt')::BIGINT AS crawler_hosts
FROM sent GROUP BY agent
"""

# Small folders have fewer than a million lines per date, so one file each.
COMPACT_STREAM_STORE_SQL = "SELECT ts::DATE AS date, count(*)::BIGINT AS lines, 1::BIGINT AS files FROM (" + \
    MESSAGE_STREAM_TO_PARQUET_SQL + ") GROUP BY 1"
