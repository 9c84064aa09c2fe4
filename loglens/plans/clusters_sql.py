"""Reference SQL (DuckDB dialect) for the clustering reports that have an exact answer.

Principal components and k-means have no closed form in SQL; they are checked
by invariants in the tests instead.
"""

from loglens.plans.server_sql import SERVER_LOG_CTE

REQUESTS_CTE = SERVER_LOG_CTE + """
, req AS (
    SELECT host, method, endpoint, status, coalesce(content_size, 0)::BIGINT AS content_size
    FROM prepared WHERE status IS NOT NULL
), freq AS (
    SELECT 'host' AS column_name, host AS value, count(*)::BIGINT AS frequency FROM req GROUP BY host
    UNION ALL
    SELECT 'method', method, count(*)::BIGINT FROM req GROUP BY method
    UNION ALL
    SELECT 'endpoint', endpoint, count(*)::BIGINT FROM req GROUP BY endpoint
), idx AS (
    SELECT column_name, value, frequency,
        (row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value ASC NULLS FIRST) - 1)::INTEGER AS index
    FROM freq
), feat AS (
    SELECT r.*, r.status::DOUBLE AS x1, r.content_size::DOUBLE AS x2,
        h.index::DOUBLE AS x3, m.index::DOUBLE AS x4, e.index::DOUBLE AS x5
    FROM req r
    LEFT JOIN idx h ON h.column_name = 'host' AND h.value IS NOT DISTINCT FROM r.host
    LEFT JOIN idx m ON m.column_name = 'method' AND m.value IS NOT DISTINCT FROM r.method
    LEFT JOIN idx e ON e.column_name = 'endpoint' AND e.value IS NOT DISTINCT FROM r.endpoint
), mm AS (
    SELECT min(x1) AS lo1, max(x1) AS hi1, min(x2) AS lo2, max(x2) AS hi2, min(x3) AS lo3,
           max(x3) AS hi3, min(x4) AS lo4, max(x4) AS hi4, min(x5) AS lo5, max(x5) AS hi5
    FROM feat
), scaled AS (
    SELECT host, method, endpoint, status, content_size,
        CASE WHEN hi1 = lo1 THEN 0.5 ELSE (x1 - lo1) / (hi1 - lo1) END AS f_status,
        CASE WHEN hi2 = lo2 THEN 0.5 ELSE (x2 - lo2) / (hi2 - lo2) END AS f_size,
        CASE WHEN hi3 = lo3 THEN 0.5 ELSE (x3 - lo3) / (hi3 - lo3) END AS f_host,
        CASE WHEN hi4 = lo4 THEN 0.5 ELSE (x4 - lo4) / (hi4 - lo4) END AS f_method,
        CASE WHEN hi5 = lo5 THEN 0.5 ELSE (x5 - lo5) / (hi5 - lo5) END AS f_endpoint
    FROM feat, mm
), labelled AS (
    SELECT *, ((CASE WHEN status >= 400 THEN 2 ELSE 0 END)
             + (CASE WHEN method IN ('POST', 'DELETE') THEN 1 ELSE 0 END))::INTEGER AS prediction
    FROM scaled
)
"""

INDEX_CATEGORIES_SQL = REQUESTS_CTE + "SELECT column_name, value, frequency, index FROM idx"

SCALED_FEATURES_SQL = REQUESTS_CTE + """
SELECT host, method, endpoint, status, content_size, f_status, f_size, f_host, f_method, f_endpoint
FROM scaled
"""

SILHOUETTE_SCORE_SQL = REQUESTS_CTE + """
, pts AS (
    SELECT row_number() OVER () AS pid, prediction,
        f_status AS a1, f_size AS a2, f_host AS a3, f_method AS a4, f_endpoint AS a5,
        f_status * f_status + f_size * f_size + f_host * f_host + f_method * f_method
            + f_endpoint * f_endpoint AS sq
    FROM labelled
), cs AS (
    SELECT prediction AS c, count(*)::DOUBLE AS n, sum(a1) AS s1, sum(a2) AS s2, sum(a3) AS s3,
        sum(a4) AS s4, sum(a5) AS s5, sum(sq) AS ssq
    FROM pts GROUP BY prediction
), d AS (
    SELECT p.pid, p.prediction, cs.c, cs.n,
        p.sq + cs.ssq / cs.n
            - 2 * (p.a1 * cs.s1 + p.a2 * cs.s2 + p.a3 * cs.s3 + p.a4 * cs.s4 + p.a5 * cs.s5) / cs.n AS md
    FROM pts p CROSS JOIN cs
), per AS (
    SELECT pid,
        max(CASE WHEN c = prediction THEN n END) AS own_n,
        max(CASE WHEN c = prediction THEN md END) AS own_md,
        min(CASE WHEN c <> prediction THEN md END) AS b
    FROM d GROUP BY pid
), s AS (
    SELECT CASE WHEN own_n = 1 THEN 0.0
                WHEN greatest(b, own_md * own_n / (own_n - 1)) = 0 THEN 0.0
                ELSE (b - own_md * own_n / (own_n - 1)) / greatest(b, own_md * own_n / (own_n - 1))
           END AS s
    FROM per
)
SELECT CASE WHEN (SELECT count(*) FROM cs) < 2 THEN NULL ELSE avg(s) END AS silhouette FROM s
"""

CLUSTER_SIZES_SQL = REQUESTS_CTE + """
SELECT prediction, count(*)::BIGINT AS count FROM labelled GROUP BY prediction
"""

CLUSTER_BY_METHOD_SQL = REQUESTS_CTE + """
SELECT prediction, method, count(*)::BIGINT AS count FROM labelled GROUP BY prediction, method
"""

CLUSTER_BY_STATUS_SQL = REQUESTS_CTE + """
SELECT prediction, status, count(*)::BIGINT AS count FROM labelled GROUP BY prediction, status
"""

CLUSTER_CROSSTAB_SQL = REQUESTS_CTE + """
, p AS (SELECT DISTINCT prediction FROM labelled),
st AS (SELECT DISTINCT status FROM labelled),
c AS (SELECT prediction, status, count(*) AS n FROM labelled GROUP BY prediction, status)
SELECT p.prediction, st.status, coalesce(c.n, 0)::BIGINT AS count
FROM p CROSS JOIN st LEFT JOIN c ON c.prediction = p.prediction AND c.status = st.status
"""
