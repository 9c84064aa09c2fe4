"""Reference SQL (DuckDB dialect) for the access-log reports.

Each constant states, over the raw ``access_lines`` table, what the report of
the same name returns.  The tests run these statements in DuckDB and compare
them with the Spark results, so the field rules are written here a second time
in another engine's regular-expression dialect.
"""

# CTE fragments that parse ``src(<keys>, value)`` into
# ``parsed(<keys>, value, host, ts, method, endpoint, protocol, status, content_size)``
# without dropping or filling anything (NULL lines are left out).
PARSE_LINES_FRAGMENT = r"""
extracted AS (
    SELECT {KEYS}, value,
        regexp_extract(value, '^([^ ]*) ', 1) AS host,
        regexp_extract(value, '^[^"]*"([^"]*)"', 1) AS req,
        regexp_extract(value, '^[^"]*"[^"]*" ([0-9]{3})', 1) AS status_txt,
        regexp_extract(value, '^[^"]*"[^"]*" [0-9]{3} ([0-9]+)', 1) AS size_txt,
        regexp_extract(value, '\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}) [+-][0-9]{4}\]', 1) AS t
    FROM src WHERE value IS NOT NULL
), parsed AS (
    SELECT {KEYS}, value, host,
        CASE WHEN t <> ''
              AND substr(t, 4, 3) IN ('Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec')
              AND TRY_CAST(substr(t, 13, 2) AS INT) <= 23
              AND TRY_CAST(substr(t, 16, 2) AS INT) <= 59
              AND TRY_CAST(substr(t, 19, 2) AS INT) <= 59
             THEN try_strptime(t, '%d/%b/%Y:%H:%M:%S') END AS ts,
        regexp_extract(req, '^([^ ]+) ([^ ]+)(?: ([^ ]+))?$', 1) AS method,
        regexp_extract(req, '^([^ ]+) ([^ ]+)(?: ([^ ]+))?$', 2) AS endpoint,
        regexp_extract(req, '^([^ ]+) ([^ ]+)(?: ([^ ]+))?$', 3) AS protocol,
        TRY_CAST(NULLIF(status_txt, '') AS INTEGER) AS status,
        TRY_CAST(NULLIF(size_txt, '') AS BIGINT) AS content_size
    FROM extracted
)
"""


def parse_lines_fragment(keys: str) -> str:
    """:data:`PARSE_LINES_FRAGMENT` for the given comma-separated key columns."""
    return PARSE_LINES_FRAGMENT.replace("{KEYS}", keys)


# The cleaned access log as a CTE named ``logs`` (plus ``parsed``, the
# uncleaned parse of every distinct non-NULL line).
ACCESS_LOG_CTE = (
    "WITH src AS (SELECT DISTINCT file_name, line_no, value FROM access_lines),"
    + parse_lines_fragment("file_name, line_no")
    + """, logs AS (
    SELECT file_name, line_no, host, ts, method, endpoint, protocol, status,
        coalesce(content_size, 0)::BIGINT AS content_size,
        CAST(ts AS DATE) AS date,
        year(ts)::INTEGER AS year, month(ts)::INTEGER AS month, day(ts)::INTEGER AS day,
        hour(ts)::INTEGER AS hour, minute(ts)::INTEGER AS minute, second(ts)::INTEGER AS second,
        dayname(ts) AS day_of_week
    FROM parsed WHERE status IS NOT NULL
)
""")

ACCESS_LOG_INGEST_SQL = ACCESS_LOG_CTE + "SELECT * FROM logs"

EXPORT_LOGS_CSV_SQL = ACCESS_LOG_INGEST_SQL

BUSIEST_ENDPOINT_PER_WEEKDAY_SQL = ACCESS_LOG_CTE + """
, counts AS (
    SELECT day_of_week, endpoint, count(*)::BIGINT AS invocations
    FROM logs WHERE day_of_week IS NOT NULL GROUP BY ALL
)
SELECT day_of_week, endpoint, invocations FROM counts
QUALIFY row_number() OVER (PARTITION BY day_of_week ORDER BY invocations DESC, endpoint ASC) = 1
"""

WEEKDAY_ENDPOINT_COUNTS_SQL = ACCESS_LOG_CTE + """
SELECT day_of_week, endpoint, count(*)::BIGINT AS invocations
FROM logs WHERE day_of_week IS NOT NULL GROUP BY ALL
"""

TOP_ENDPOINT_TIES_PER_WEEKDAY_SQL = ACCESS_LOG_CTE + """
, counts AS (
    SELECT day_of_week, endpoint, count(*)::BIGINT AS invocations
    FROM logs WHERE day_of_week IS NOT NULL GROUP BY ALL
)
SELECT day_of_week, endpoint, invocations FROM counts
QUALIFY invocations = max(invocations) OVER (PARTITION BY day_of_week)
"""

ACCESS_LOG_QUALITY_SQL = r"""
WITH lines AS (
    SELECT file_name, line_no, any_value(value) AS value, count(*) AS copies
    FROM access_lines GROUP BY file_name, line_no
), f AS (
    SELECT copies, value IS NULL AS is_null,
        regexp_extract(value, '^[^"]*"[^"]*" ([0-9]{3})', 1) <> '' AS parsed,
        regexp_extract(value, '^[^"]*"[^"]*" [0-9]{3} ([0-9]+)', 1) = '' AS no_size,
        regexp_extract(value, '^[^"]*"([^"]*)"', 1) AS req,
        regexp_extract(value, '\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}) [+-][0-9]{4}\]', 1) AS t
    FROM lines
), g AS (
    SELECT *,
        CASE WHEN t <> ''
              AND substr(t, 4, 3) IN ('Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec')
              AND TRY_CAST(substr(t, 13, 2) AS INT) <= 23
              AND TRY_CAST(substr(t, 16, 2) AS INT) <= 59
              AND TRY_CAST(substr(t, 19, 2) AS INT) <= 59
             THEN try_strptime(t, '%d/%b/%Y:%H:%M:%S') END AS ts,
        regexp_extract(req, '^([^ ]+) ([^ ]+)(?: ([^ ]+))?$', 1) AS method,
        regexp_extract(req, '^([^ ]+) ([^ ]+)(?: ([^ ]+))?$', 3) AS protocol
    FROM f
)
SELECT count(*)::BIGINT AS lines,
       (sum(copies) - count(*))::BIGINT AS repeated_rows,
       count(*) FILTER (WHERE is_null)::BIGINT AS null_lines,
       count(*) FILTER (WHERE NOT is_null AND NOT parsed)::BIGINT AS no_status_lines,
       count(*) FILTER (WHERE parsed)::BIGINT AS parsed_rows,
       count(*) FILTER (WHERE parsed AND no_size)::BIGINT AS no_size_rows,
       count(*) FILTER (WHERE parsed AND ts IS NULL)::BIGINT AS null_ts_rows,
       count(*) FILTER (WHERE parsed AND method = '')::BIGINT AS blank_request_rows,
       count(*) FILTER (WHERE parsed AND protocol = '')::BIGINT AS blank_protocol_rows
FROM g
"""

LINES_MISSING_STATUS_SQL = ACCESS_LOG_CTE + """
SELECT file_name, line_no, value, host FROM parsed WHERE status IS NULL
"""

LINES_MISSING_SIZE_SQL = ACCESS_LOG_CTE + """
SELECT file_name, line_no, value, status FROM parsed
WHERE status IS NOT NULL AND content_size IS NULL
"""

ROWS_WITH_NULLS_SQL = ACCESS_LOG_CTE + """
SELECT file_name, line_no, status, content_size, ts FROM parsed
WHERE status IS NULL OR content_size IS NULL OR ts IS NULL
"""

SIZE_STATS_SQL = ACCESS_LOG_CTE + """
SELECT min(content_size)::BIGINT AS min_size, max(content_size)::BIGINT AS max_size,
       avg(content_size)::DOUBLE AS mean_size, stddev_samp(content_size)::DOUBLE AS stddev_size,
       count(*)::BIGINT AS rows
FROM logs
"""

DESCRIBE_CONTENT_SIZE_SQL = ACCESS_LOG_CTE + """
, s AS (
    SELECT count(content_size)::DOUBLE AS c, avg(content_size)::DOUBLE AS m,
           stddev_samp(content_size)::DOUBLE AS sd,
           min(content_size)::DOUBLE AS lo, max(content_size)::DOUBLE AS hi
    FROM logs
)
SELECT 'count' AS summary, c AS value FROM s UNION ALL
SELECT 'mean', m FROM s UNION ALL
SELECT 'stddev', sd FROM s UNION ALL
SELECT 'min', lo FROM s UNION ALL
SELECT 'max', hi FROM s
"""

STATUS_COUNTS_SQL = ACCESS_LOG_CTE + """
SELECT status, count(*)::BIGINT AS count FROM logs GROUP BY status
"""

STATUS_LOG_COUNTS_SQL = ACCESS_LOG_CTE + """
SELECT status, count(*)::BIGINT AS count, ln(count(*))::DOUBLE AS log_count
FROM logs GROUP BY status
"""

DISTINCT_STATUS_COUNT_SQL = ACCESS_LOG_CTE + """
SELECT count(DISTINCT status)::BIGINT AS statuses FROM logs
"""

UNIQUE_HOST_COUNT_SQL = ACCESS_LOG_CTE + """
SELECT count(DISTINCT host)::BIGINT AS hosts FROM logs
"""

HOST_DAYS_SQL = ACCESS_LOG_CTE + """
SELECT DISTINCT date, host FROM logs WHERE date IS NOT NULL
"""

DAILY_UNIQUE_HOSTS_SQL = ACCESS_LOG_CTE + """
SELECT date, count(DISTINCT host)::BIGINT AS unique_hosts
FROM logs WHERE date IS NOT NULL GROUP BY date
"""

DAILY_REQUESTS_SQL = ACCESS_LOG_CTE + """
SELECT date, count(*)::BIGINT AS total_reqs FROM logs WHERE date IS NOT NULL GROUP BY date
"""

DAILY_REQUESTS_PER_HOST_SQL = ACCESS_LOG_CTE + """
SELECT date, count(*)::BIGINT AS total_reqs, count(DISTINCT host)::BIGINT AS total_hosts,
       (count(*) / count(DISTINCT host))::DOUBLE AS avg_reqs
FROM logs WHERE date IS NOT NULL GROUP BY date
"""

DAILY_TRAFFIC_SUMMARY_SQL = ACCESS_LOG_CTE + """
SELECT date, count(*)::BIGINT AS requests, count(DISTINCT host)::BIGINT AS unique_hosts,
       sum(content_size)::BIGINT AS bytes,
       count(*) FILTER (WHERE status = 200)::BIGINT AS ok,
       count(*) FILTER (WHERE status = 404)::BIGINT AS not_found,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599)::BIGINT AS server_errors
FROM logs WHERE date IS NOT NULL GROUP BY date
"""

HOURLY_STATUS_MIX_SQL = ACCESS_LOG_CTE + """
SELECT hour, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE status // 100 = 2)::BIGINT AS success,
       count(*) FILTER (WHERE status // 100 = 3)::BIGINT AS redirect,
       count(*) FILTER (WHERE status // 100 = 4)::BIGINT AS client_error,
       count(*) FILTER (WHERE status // 100 = 5)::BIGINT AS server_error
FROM logs WHERE hour IS NOT NULL GROUP BY hour
"""

NOT_FOUND_TOTAL_SQL = ACCESS_LOG_CTE + """
SELECT count(*) FILTER (WHERE status = 404)::BIGINT AS not_found FROM logs
"""

NOT_FOUND_BY_DAY_SQL = ACCESS_LOG_CTE + """
SELECT date, count(*)::BIGINT AS count FROM logs
WHERE status = 404 AND date IS NOT NULL GROUP BY date
"""

NOT_FOUND_BY_HOUR_SQL = ACCESS_LOG_CTE + """
SELECT hour, count(*)::BIGINT AS count FROM logs
WHERE status = 404 AND hour IS NOT NULL GROUP BY hour
"""

NOT_FOUND_BY_WEEKDAY_SQL = ACCESS_LOG_CTE + """
SELECT day_of_week, count(*)::BIGINT AS count FROM logs
WHERE status = 404 AND day_of_week IS NOT NULL GROUP BY day_of_week
"""


def _ranked(inner: str, key: str, k: int, ascending: bool = False) -> str:
    direction = "ASC" if ascending else "DESC"
    return ACCESS_LOG_CTE + f"""
, counts AS ({inner})
SELECT rank, {key}, count FROM (
    SELECT row_number() OVER (ORDER BY count {direction}, {key} ASC)::INTEGER AS rank, {key}, count
    FROM counts
) WHERE rank <= {k}
"""


TOP_HOSTS_SQL = _ranked("SELECT host, count(*)::BIGINT AS count FROM logs GROUP BY host", "host", 10)
TOP_ENDPOINTS_SQL = _ranked(
    "SELECT endpoint, count(*)::BIGINT AS count FROM logs GROUP BY endpoint", "endpoint", 20)
TOP_ERROR_ENDPOINTS_SQL = _ranked(
    "SELECT endpoint, count(*)::BIGINT AS count FROM logs WHERE status <> 200 GROUP BY endpoint",
    "endpoint", 10)
TOP_NOT_FOUND_ENDPOINTS_SQL = _ranked(
    "SELECT endpoint, count(*)::BIGINT AS count FROM logs WHERE status = 404 GROUP BY endpoint",
    "endpoint", 20)
TOP_NOT_FOUND_HOSTS_SQL = _ranked(
    "SELECT host, count(*)::BIGINT AS count FROM logs WHERE status = 404 GROUP BY host", "host", 20)

PEAK_NOT_FOUND_DAYS_SQL = ACCESS_LOG_CTE + """
, counts AS (
    SELECT date, count(*)::BIGINT AS count FROM logs
    WHERE status = 404 AND date IS NOT NULL GROUP BY date
)
SELECT rank, date, count FROM (
    SELECT row_number() OVER (ORDER BY count DESC, date ASC)::INTEGER AS rank, date, count FROM counts
) WHERE rank <= 3
"""

QUIETEST_NOT_FOUND_YEARS_SQL = ACCESS_LOG_CTE + """
, counts AS (
    SELECT year, count(*)::BIGINT AS count FROM logs
    WHERE status = 404 AND year IS NOT NULL GROUP BY year
)
SELECT rank, year, count FROM (
    SELECT row_number() OVER (ORDER BY count ASC, year ASC)::INTEGER AS rank, year, count FROM counts
) WHERE rank <= 10
"""

LOG_PREVIEW_SQL = ACCESS_LOG_CTE + """
SELECT * FROM logs ORDER BY ts ASC NULLS LAST, file_name, line_no LIMIT 5
"""

# Requests with a time, each with the number of its visit.
VISITS_CTE = ACCESS_LOG_CTE + """
, marked AS (
    SELECT *, coalesce(ts > lag(ts) OVER w + INTERVAL 30 MINUTE, true)::INTEGER AS starts
    FROM logs WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY host ORDER BY ts, file_name, line_no)
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY host ORDER BY ts, file_name, line_no ROWS UNBOUNDED PRECEDING) AS visit
    FROM marked
)
"""

VISITOR_SESSIONS_SQL = VISITS_CTE + """
SELECT host, min(ts) AS session_start, max(ts) AS session_end, count(*)::BIGINT AS requests,
    first(endpoint ORDER BY ts, file_name, line_no) AS entry_endpoint,
    last(endpoint ORDER BY ts, file_name, line_no) AS exit_endpoint
FROM numbered GROUP BY host, visit
"""

CONCURRENT_VISITS_SQL = "WITH visits AS (" + VISITOR_SESSIONS_SQL + """
), parts AS (
    SELECT unnest(generate_series(date_trunc('hour', session_start), date_trunc('hour', session_end), INTERVAL 1 HOUR))
        AS hour_start, session_start, session_end FROM visits
), active AS (
    SELECT p.hour_start, i.moment, count(*) AS n FROM parts p
    JOIN (SELECT DISTINCT hour_start, greatest(session_start, hour_start) AS moment FROM parts) i
        ON p.hour_start = i.hour_start AND i.moment BETWEEN p.session_start AND p.session_end
    GROUP BY p.hour_start, i.moment
)
SELECT hour_start, any_value(c.n)::BIGINT AS visits, max(a.n)::BIGINT AS peak_visits, first(moment ORDER BY a.n DESC, moment) AS peak_at
FROM active a JOIN (SELECT hour_start, count(*) AS n FROM parts GROUP BY hour_start) c USING (hour_start)
GROUP BY hour_start
"""

CLICK_PATHS_SQL = VISITS_CTE + """
, named AS (
    SELECT *, lag(endpoint) OVER (PARTITION BY host, visit ORDER BY ts, file_name, line_no) AS before
    FROM numbered WHERE endpoint <> ''
), pages AS (
    SELECT host, visit, list(endpoint ORDER BY ts, file_name, line_no) AS pages
    FROM named WHERE before IS NULL OR before <> endpoint GROUP BY host, visit
), starts AS (
    SELECT host, visit, pages, n, unnest(range(1, len(pages) - n + 2)) AS i
    FROM (SELECT *, unnest([2, 3, 4, 5]) AS n FROM pages) WHERE len(pages) >= n
), found AS (SELECT DISTINCT host, visit, pages[i:i + n - 1] AS path FROM starts)
SELECT path, count(*)::BIGINT AS visits FROM found GROUP BY path
HAVING count(*) >= 2 AND count(*) >= 0.001 * (SELECT count(*) FROM pages WHERE len(pages) >= 2)
"""

UNUSUAL_HOURS_SQL = ACCESS_LOG_CTE + """
, hours AS (SELECT date_trunc('hour', ts) AS h, count(*) AS n FROM logs WHERE ts IS NOT NULL GROUP BY h)
, every AS (SELECT unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h FROM hours)
, sent AS (SELECT h + k * INTERVAL 7 DAY AS h, n FROM hours, (SELECT unnest(range(1, 9)) AS k))
, judged AS (
    SELECT h, median(n)::DOUBLE AS usual, list(n) AS before FROM sent SEMI JOIN every USING (h) GROUP BY h HAVING count(*) >= 4
), rated AS (
    SELECT h, usual, greatest(list_aggregate(list_transform(before, lambda x: abs(x - usual)), 'median'), sqrt(usual)) AS spread
    FROM judged
)
SELECT h AS hour_start, coalesce(n, 0)::BIGINT AS requests, usual, spread, (coalesce(n, 0) - usual) / spread AS score
FROM rated LEFT JOIN hours USING (h) WHERE abs((coalesce(n, 0) - usual) / spread) > 3
"""

UNREADABLE_LINE_PATTERNS_SQL = "WITH bad AS (" + LINES_MISSING_STATUS_SQL + """
), pieces AS (
    SELECT file_name, line_no, generate_subscripts(string_split(value, ' '), 1) AS place, unnest(string_split(value, ' ')) AS piece
    FROM bad
), common AS (
    SELECT place, piece, true AS common FROM pieces GROUP BY place, piece
    HAVING count(*) >= 2 AND 100 * count(*) >= (SELECT count(*) FROM bad)
), patterns AS (
    SELECT file_name, line_no, string_agg(CASE WHEN common THEN piece ELSE '*' END, ' ' ORDER BY place) AS pattern
    FROM pieces LEFT JOIN common USING (place, piece) GROUP BY file_name, line_no
)
SELECT pattern, count(*)::BIGINT AS lines, first(file_name ORDER BY file_name, line_no) AS file_name,
    first(line_no ORDER BY file_name, line_no) AS line_no, first(value ORDER BY file_name, line_no) AS example
FROM patterns JOIN bad USING (file_name, line_no) GROUP BY pattern
"""

INCREMENTAL_LOG_INGEST_SQL = ACCESS_LOG_CTE + """
SELECT file_name, count(*)::BIGINT AS lines, max(line_no) AS last_line, count(status)::BIGINT AS requests,
    (count(*) - count(status))::BIGINT AS rejected
FROM (SELECT DISTINCT file_name, line_no FROM src) LEFT JOIN logs USING (file_name, line_no) GROUP BY file_name
"""

VISITOR_RETENTION_SQL = ACCESS_LOG_CTE + """
, weeks AS (
    SELECT DISTINCT host, date_trunc('week', date)::DATE AS week FROM logs WHERE date IS NOT NULL
), firsts AS (
    SELECT host, min(week) AS first_week FROM weeks GROUP BY host
)
SELECT first_week, ((week - first_week) // 7)::INTEGER AS weeks_later, count(*)::BIGINT AS hosts,
    count(*) / (SELECT count(*) FROM firsts f WHERE f.first_week = firsts.first_week) AS share
FROM weeks JOIN firsts USING (host) GROUP BY first_week, weeks_later
"""

PROBING_HOSTS_SQL = ACCESS_LOG_CTE + """
, missed AS (
    SELECT host, ts, endpoint FROM logs WHERE status = 404 AND ts IS NOT NULL
), windows AS (
    SELECT s.host, s.ts, count(DISTINCT m.endpoint) AS endpoints, count(*) AS requests
    FROM (SELECT DISTINCT host, ts FROM missed) s
    JOIN missed m ON m.host = s.host AND m.ts >= s.ts AND m.ts < s.ts + INTERVAL 1 HOUR
    GROUP BY s.host, s.ts
)
SELECT host, endpoints::BIGINT AS missing_endpoints, ts AS window_start, requests::BIGINT AS requests
FROM windows QUALIFY row_number() OVER (PARTITION BY host ORDER BY endpoints DESC, ts) = 1
"""
