"""Reference SQL (DuckDB dialect) for the server-log jobs and reports.

Each constant states, over the stored ``server_records`` table, what the job
or report of the same name returns; the tests compare them with Spark.
"""

SERVER_LOG_CTE = r"""
WITH typed AS (
    SELECT ip_address AS host, method, endpoint, http_version,
        CASE WHEN http_version = '' THEN '' ELSE 'HTTP/' || http_version END AS protocol,
        CASE WHEN regexp_full_match(response_code, '[0-9]+') THEN TRY_CAST(response_code AS INTEGER) END AS status,
        CASE WHEN regexp_full_match(bytes, '[0-9]+') THEN TRY_CAST(bytes AS BIGINT) END AS content_size,
        CASE WHEN regexp_full_match(year, '[0-9]+') THEN TRY_CAST(year AS INTEGER) END AS year,
        CASE month WHEN 'Jan' THEN 1 WHEN 'Feb' THEN 2 WHEN 'Mar' THEN 3 WHEN 'Apr' THEN 4
                   WHEN 'May' THEN 5 WHEN 'Jun' THEN 6 WHEN 'Jul' THEN 7 WHEN 'Aug' THEN 8
                   WHEN 'Sep' THEN 9 WHEN 'Oct' THEN 10 WHEN 'Nov' THEN 11 WHEN 'Dec' THEN 12 END AS month,
        CASE WHEN regexp_full_match(day, '[0-9]+') THEN TRY_CAST(day AS INTEGER) END AS day,
        CASE WHEN regexp_full_match(hour, '[0-9]+') THEN TRY_CAST(hour AS INTEGER) END AS hour,
        CASE WHEN regexp_full_match(minute, '[0-9]+') THEN TRY_CAST(minute AS INTEGER) END AS minute
    FROM server_records
), dated AS (
    SELECT *,
        CASE WHEN year BETWEEN 1 AND 9999 AND day BETWEEN 1 AND 31
             THEN TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) END AS date
    FROM typed WHERE month IS NOT NULL
), prepared AS (
    SELECT host,
        CASE WHEN date IS NOT NULL AND hour <= 23 AND minute <= 59
             THEN date + make_time(hour, minute, 0) END AS ts,
        method, endpoint, protocol, http_version, status, content_size, date,
        year, month, day, hour, minute, dayname(date) AS day_of_week
    FROM dated
)
"""

SERVER_LOG_PREPARE_SQL = SERVER_LOG_CTE + "SELECT * FROM prepared"

COPY_LOG_DATASET_SQL = "SELECT * FROM server_records"

SERVER_LOG_QUALITY_SQL = """
SELECT count(*)::BIGINT AS rows,
    count(*) FILTER (WHERE ip_address = '' AND year = '' AND month = '' AND day = '' AND hour = ''
                     AND minute = '' AND method = '' AND endpoint = '' AND http_version = ''
                     AND response_code = '' AND bytes = '')::BIGINT AS blank_rows,
    count(*) FILTER (WHERE response_code = '')::BIGINT AS no_code_rows,
    count(*) FILTER (WHERE hour = '' OR minute = '')::BIGINT AS no_time_rows,
    count(*) FILTER (WHERE ends_with(endpoint, '"'))::BIGINT AS quoted_endpoint_rows,
    count(*) FILTER (WHERE ip_address IS NULL OR year IS NULL OR month IS NULL OR day IS NULL
                     OR hour IS NULL OR minute IS NULL OR method IS NULL OR endpoint IS NULL
                     OR http_version IS NULL OR response_code IS NULL OR bytes IS NULL)::BIGINT AS null_rows
FROM server_records
"""

NULL_COUNTS_SQL = SERVER_LOG_CTE + """
SELECT count(*)::BIGINT AS rows,
    count(*) FILTER (WHERE ts IS NULL)::BIGINT AS nulls_ts,
    count(*) FILTER (WHERE status IS NULL)::BIGINT AS nulls_status,
    count(*) FILTER (WHERE content_size IS NULL)::BIGINT AS nulls_content_size,
    count(*) FILTER (WHERE date IS NULL)::BIGINT AS nulls_date,
    count(*) FILTER (WHERE year IS NULL)::BIGINT AS nulls_year,
    count(*) FILTER (WHERE month IS NULL)::BIGINT AS nulls_month,
    count(*) FILTER (WHERE day IS NULL)::BIGINT AS nulls_day,
    count(*) FILTER (WHERE hour IS NULL)::BIGINT AS nulls_hour,
    count(*) FILTER (WHERE minute IS NULL)::BIGINT AS nulls_minute
FROM prepared
"""

_PREPARED_COLUMNS = ["host", "ts", "method", "endpoint", "protocol", "http_version", "status",
                     "content_size", "date", "year", "month", "day", "hour", "minute",
                     "day_of_week"]

CONSTANT_COLUMNS_SQL = SERVER_LOG_CTE + "\n UNION ALL \n".join(
    f"""SELECT '{c}' AS column_name, CAST(min({c}) AS VARCHAR) AS value FROM prepared
HAVING count(*) > 0 AND (count({c}) = 0 OR (count({c}) = count(*) AND min({c}) = max({c})))"""
    for c in _PREPARED_COLUMNS
)

DISTINCT_HTTP_VERSIONS_SQL = """
SELECT http_version, count(*)::BIGINT AS count FROM server_records GROUP BY http_version
"""

SERVER_OK_BY_DAY_SQL = SERVER_LOG_CTE + """
SELECT date, count(*)::BIGINT AS count FROM prepared
WHERE status = 200 AND date IS NOT NULL GROUP BY date
"""

SERVER_OK_BY_HOUR_SQL = SERVER_LOG_CTE + """
SELECT hour, count(*)::BIGINT AS count FROM prepared
WHERE status = 200 AND hour IS NOT NULL GROUP BY hour
"""

SERVER_OK_BY_WEEKDAY_SQL = SERVER_LOG_CTE + """
SELECT day_of_week, count(*)::BIGINT AS count FROM prepared
WHERE status = 200 AND day_of_week IS NOT NULL GROUP BY day_of_week
"""

SERVER_TOP_ADDRESSES_SQL = SERVER_LOG_CTE + """
, counts AS (SELECT host, count(*)::BIGINT AS count FROM prepared GROUP BY host)
SELECT rank, host, count FROM (
    SELECT row_number() OVER (ORDER BY count DESC, host ASC)::INTEGER AS rank, host, count FROM counts
) WHERE rank <= 10
"""

SERVER_TOP_OK_ENDPOINTS_SQL = SERVER_LOG_CTE + """
, counts AS (SELECT endpoint, count(*)::BIGINT AS count FROM prepared WHERE status = 200 GROUP BY endpoint)
SELECT rank, endpoint, count FROM (
    SELECT row_number() OVER (ORDER BY count DESC, endpoint ASC)::INTEGER AS rank, endpoint, count
    FROM counts
) WHERE rank <= 20
"""

METHOD_COUNTS_SQL = SERVER_LOG_CTE + """
SELECT method, count(*)::BIGINT AS count FROM prepared GROUP BY method
"""

METHOD_BY_STATUS_SQL = SERVER_LOG_CTE + """
SELECT status, method, count(*)::BIGINT AS count FROM prepared GROUP BY status, method
"""

METHOD_BY_HOST_SQL = SERVER_LOG_CTE + """
SELECT host, method, count(*)::BIGINT AS count FROM prepared GROUP BY host, method
"""

METHOD_BY_ENDPOINT_SQL = SERVER_LOG_CTE + """
SELECT endpoint, method, count(*)::BIGINT AS count FROM prepared GROUP BY endpoint, method
"""
