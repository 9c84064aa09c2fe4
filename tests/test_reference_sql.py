"""Every report with an exact answer equals its reference SQL run in DuckDB.

Runs on the smallest scale and on the folder of odd rows (NULLs, repeated
rows, repeated keys).
"""

from __future__ import annotations

import pytest

from helpers import assert_matches_sql, data_dir
from loglens.plans import access, access_sql, clusters, clusters_sql, incremental, ingest, ingest_sql
from loglens.plans import server, server_sql, words, words_sql

CASES = [
    (access.access_log_ingest, access_sql.ACCESS_LOG_INGEST_SQL),
    (access.busiest_endpoint_per_weekday, access_sql.BUSIEST_ENDPOINT_PER_WEEKDAY_SQL),
    (access.access_log_quality, access_sql.ACCESS_LOG_QUALITY_SQL),
    (access.lines_missing_status, access_sql.LINES_MISSING_STATUS_SQL),
    (access.lines_missing_size, access_sql.LINES_MISSING_SIZE_SQL),
    (access.rows_with_nulls, access_sql.ROWS_WITH_NULLS_SQL),
    (access.export_logs_csv, access_sql.EXPORT_LOGS_CSV_SQL),
    (access.log_preview, access_sql.LOG_PREVIEW_SQL),
    (access.size_stats, access_sql.SIZE_STATS_SQL),
    (access.describe_content_size, access_sql.DESCRIBE_CONTENT_SIZE_SQL),
    (access.status_counts, access_sql.STATUS_COUNTS_SQL),
    (access.status_log_counts, access_sql.STATUS_LOG_COUNTS_SQL),
    (access.distinct_status_count, access_sql.DISTINCT_STATUS_COUNT_SQL),
    (access.unique_host_count, access_sql.UNIQUE_HOST_COUNT_SQL),
    (access.host_days, access_sql.HOST_DAYS_SQL),
    (access.daily_unique_hosts, access_sql.DAILY_UNIQUE_HOSTS_SQL),
    (access.daily_requests, access_sql.DAILY_REQUESTS_SQL),
    (access.daily_requests_per_host, access_sql.DAILY_REQUESTS_PER_HOST_SQL),
    (access.daily_traffic_summary, access_sql.DAILY_TRAFFIC_SUMMARY_SQL),
    (access.hourly_status_mix, access_sql.HOURLY_STATUS_MIX_SQL),
    (access.not_found_total, access_sql.NOT_FOUND_TOTAL_SQL),
    (access.not_found_by_day, access_sql.NOT_FOUND_BY_DAY_SQL),
    (access.not_found_by_hour, access_sql.NOT_FOUND_BY_HOUR_SQL),
    (access.not_found_by_weekday, access_sql.NOT_FOUND_BY_WEEKDAY_SQL),
    (access.weekday_endpoint_counts, access_sql.WEEKDAY_ENDPOINT_COUNTS_SQL),
    (access.top_endpoint_ties_per_weekday, access_sql.TOP_ENDPOINT_TIES_PER_WEEKDAY_SQL),
    (access.top_hosts, access_sql.TOP_HOSTS_SQL),
    (access.top_endpoints, access_sql.TOP_ENDPOINTS_SQL),
    (access.top_error_endpoints, access_sql.TOP_ERROR_ENDPOINTS_SQL),
    (access.top_not_found_endpoints, access_sql.TOP_NOT_FOUND_ENDPOINTS_SQL),
    (access.top_not_found_hosts, access_sql.TOP_NOT_FOUND_HOSTS_SQL),
    (access.peak_not_found_days, access_sql.PEAK_NOT_FOUND_DAYS_SQL),
    (access.quietest_not_found_years, access_sql.QUIETEST_NOT_FOUND_YEARS_SQL),
    (access.visitor_sessions, access_sql.VISITOR_SESSIONS_SQL),
    (access.concurrent_visits, access_sql.CONCURRENT_VISITS_SQL),
    (access.click_paths, access_sql.CLICK_PATHS_SQL),
    (access.visitor_retention, access_sql.VISITOR_RETENTION_SQL),
    (access.probing_hosts, access_sql.PROBING_HOSTS_SQL),
    (access.unusual_hours, access_sql.UNUSUAL_HOURS_SQL),
    (access.unreadable_line_patterns, access_sql.UNREADABLE_LINE_PATTERNS_SQL),
    (incremental.incremental_log_ingest, access_sql.INCREMENTAL_LOG_INGEST_SQL),
    (server.server_log_prepare, server_sql.SERVER_LOG_PREPARE_SQL),
    (server.copy_log_dataset, server_sql.COPY_LOG_DATASET_SQL),
    (server.null_counts, server_sql.NULL_COUNTS_SQL),
    (server.server_log_quality, server_sql.SERVER_LOG_QUALITY_SQL),
    (server.constant_columns, server_sql.CONSTANT_COLUMNS_SQL),
    (server.distinct_http_versions, server_sql.DISTINCT_HTTP_VERSIONS_SQL),
    (server.server_ok_by_day, server_sql.SERVER_OK_BY_DAY_SQL),
    (server.server_ok_by_hour, server_sql.SERVER_OK_BY_HOUR_SQL),
    (server.server_ok_by_weekday, server_sql.SERVER_OK_BY_WEEKDAY_SQL),
    (server.server_top_addresses, server_sql.SERVER_TOP_ADDRESSES_SQL),
    (server.server_top_ok_endpoints, server_sql.SERVER_TOP_OK_ENDPOINTS_SQL),
    (server.method_counts, server_sql.METHOD_COUNTS_SQL),
    (server.method_by_status, server_sql.METHOD_BY_STATUS_SQL),
    (server.method_by_host, server_sql.METHOD_BY_HOST_SQL),
    (server.method_by_endpoint, server_sql.METHOD_BY_ENDPOINT_SQL),
    (ingest.log_file_to_topic, ingest_sql.LOG_FILE_TO_TOPIC_SQL),
    (ingest.decode_messages, ingest_sql.DECODE_MESSAGES_SQL),
    (ingest.message_stream_to_parquet, ingest_sql.MESSAGE_STREAM_TO_PARQUET_SQL),
    (ingest.parse_json_records, ingest_sql.PARSE_JSON_RECORDS_SQL),
    (ingest.json_stream_to_sinks, ingest_sql.JSON_STREAM_TO_SINKS_SQL),
    (ingest.quarantined_json_records, ingest_sql.QUARANTINED_JSON_RECORDS_SQL),
    (ingest.parse_server_lines, ingest_sql.PARSE_SERVER_LINES_SQL),
    (ingest.agent_traffic, ingest_sql.AGENT_TRAFFIC_SQL),
    (ingest.compact_stream_store, ingest_sql.COMPACT_STREAM_STORE_SQL),
    (ingest.broken_links, ingest_sql.BROKEN_LINKS_SQL),
    (ingest.topic_traffic_by_hour, ingest_sql.TOPIC_TRAFFIC_BY_HOUR_SQL),
    (ingest.errors_on_both_feeds, ingest_sql.ERRORS_ON_BOTH_FEEDS_SQL),
    (words.word_index, words_sql.WORD_INDEX_SQL),
    (words.word_pairs, words_sql.WORD_PAIRS_SQL),
    (words.tokenize_words, words_sql.TOKENIZE_WORDS_SQL),
    (words.word_counts, words_sql.WORD_COUNTS_SQL),
    (words.content_word_counts, words_sql.CONTENT_WORD_COUNTS_SQL),
    (words.long_word_counts, words_sql.LONG_WORD_COUNTS_SQL),
    (words.top_words, words_sql.TOP_WORDS_SQL),
    (words.top_long_words, words_sql.TOP_LONG_WORDS_SQL),
    (words.book_keywords, words_sql.BOOK_KEYWORDS_SQL),
    (clusters.index_categories, clusters_sql.INDEX_CATEGORIES_SQL),
    (clusters.scaled_features, clusters_sql.SCALED_FEATURES_SQL),
    (clusters.silhouette_score, clusters_sql.SILHOUETTE_SCORE_SQL),
    (clusters.cluster_sizes, clusters_sql.CLUSTER_SIZES_SQL),
    (clusters.cluster_by_method, clusters_sql.CLUSTER_BY_METHOD_SQL),
    (clusters.cluster_by_status, clusters_sql.CLUSTER_BY_STATUS_SQL),
    (clusters.cluster_crosstab, clusters_sql.CLUSTER_CROSSTAB_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[fn.__name__ for fn, _ in CASES])
def test_matches_reference_sql(spark, fn, sql, folder):
    path = data_dir(folder)
    assert_matches_sql(fn(spark, path), sql, path, fn.__name__)
