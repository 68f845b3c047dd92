"""Every query that has reference SQL equals it on the odd tables (nulls, repeated rows,
repeated keys) and at sf0.01."""

from __future__ import annotations

import pytest

from quarry.plans import colours, comments, graph, logs, orders, pageviews, temperature, text, visits, weather
from quarry.streaming import jobs as streams
from tests.compare import assert_same
from tests.conftest import duck

CASES = [
    (comments.run_comment_load, comments.COMMENT_LOAD_SQL),
    (comments.run_average_score, comments.AVERAGE_SCORE_SQL),
    (comments.run_comment_split, comments.COMMENT_SPLIT_SQL),
    (comments.run_relative_score, comments.RELATIVE_SCORE_SQL),
    (comments.run_relative_score_broadcast, comments.RELATIVE_SCORE_SQL),
    (comments.run_keyed_upsert, comments.KEYED_UPSERT_SQL),
    (comments.run_subreddit_daily_activity, comments.SUBREDDIT_DAILY_ACTIVITY_SQL),
    (comments.run_author_activity, comments.AUTHOR_ACTIVITY_SQL),
    (comments.run_top_comment_per_subreddit, comments.TOP_COMMENT_PER_SUBREDDIT_SQL),
    (comments.run_rows_to_threshold, comments.ROWS_TO_THRESHOLD_SQL),
    (comments.run_subreddit_author_overlap, comments.SUBREDDIT_AUTHOR_OVERLAP_SQL),
    (comments.run_comment_thread_depth, comments.COMMENT_THREAD_DEPTH_SQL),
    (comments.run_comment_score_histogram, comments.COMMENT_SCORE_HISTOGRAM_SQL),
    (comments.run_author_replies, comments.AUTHOR_REPLIES_SQL),
    (text.run_word_count, text.WORD_COUNT_SQL),
    (text.run_rebalance_files, text.REBALANCE_FILES_SQL),
    (graph.run_graph_edges, graph.GRAPH_EDGES_SQL),
    (graph.run_graph_degrees, graph.GRAPH_DEGREES_SQL),
    (graph.run_bfs_distances, graph.BFS_DISTANCES_SQL),
    (graph.run_bfs_level_counts, graph.BFS_LEVEL_COUNTS_SQL),
    (graph.run_graph_components, graph.GRAPH_COMPONENTS_SQL),
    (logs.run_log_parse, logs.LOG_PARSE_SQL),
    (logs.run_log_rejects, logs.LOG_REJECTS_SQL),
    (logs.run_log_correlation, logs.LOG_CORRELATION_SQL),
    (logs.run_log_correlation_table, logs.LOG_CORRELATION_TABLE_SQL),
    (logs.run_log_total_bytes, logs.LOG_TOTAL_BYTES_SQL),
    (logs.run_log_hourly_traffic, logs.LOG_HOURLY_TRAFFIC_SQL),
    (logs.run_log_top_paths, logs.LOG_TOP_PATHS_SQL),
    (logs.run_log_status_summary, logs.LOG_STATUS_SUMMARY_SQL),
    (visits.run_visitor_sessions, visits.VISITOR_SESSIONS_SQL),
    (orders.run_order_parts, orders.ORDER_PARTS_SQL),
    (orders.run_orders_denormalize, orders.ORDERS_DENORMALIZE_SQL),
    (orders.run_order_parts_denorm, orders.ORDER_PARTS_SQL),
    (orders.run_part_order_counts, orders.PART_ORDER_COUNTS_SQL),
    (orders.run_parts_ordered_together, orders.PARTS_ORDERED_TOGETHER_SQL),
    (pageviews.run_pagecount_load, pageviews.PAGECOUNT_LOAD_SQL),
    (pageviews.run_hourly_max_views, pageviews.HOURLY_MAX_VIEWS_SQL),
    (pageviews.run_hourly_top_page, pageviews.HOURLY_TOP_PAGE_SQL),
    (pageviews.run_hourly_top_pages, pageviews.HOURLY_TOP_PAGES_SQL),
    (pageviews.run_hourly_tied_titles, pageviews.HOURLY_TIED_TITLES_SQL),
    (pageviews.run_daily_page_views, pageviews.DAILY_PAGE_VIEWS_SQL),
    (pageviews.run_daily_top_pages, pageviews.DAILY_TOP_PAGES_SQL),
    (pageviews.run_language_hourly_views, pageviews.LANGUAGE_HOURLY_VIEWS_SQL),
    (pageviews.run_page_hourly_trend, pageviews.PAGE_HOURLY_TREND_SQL),
    (streams.run_point_regression, streams.POINT_REGRESSION_SQL),
    (streams.run_stream_regression, streams.STREAM_REGRESSION_SQL),
    (streams.run_stream_average_score, streams.STREAM_AVERAGE_SCORE_SQL),
    (streams.run_stream_log_bytes, streams.STREAM_LOG_BYTES_SQL),
    (colours.run_colour_to_lab, colours.COLOUR_TO_LAB_SQL),
    (colours.run_colour_label_counts, colours.COLOUR_LABEL_COUNTS_SQL),
    (weather.run_weather_etl, weather.WEATHER_ETL_SQL),
    (weather.run_temp_range, weather.TEMP_RANGE_SQL),
    (weather.run_temp_range_sql, weather.TEMP_RANGE_SQL),
    (weather.run_weather_daily_wide, weather.WEATHER_DAILY_WIDE_SQL),
    (weather.run_station_monthly_tmax, weather.STATION_MONTHLY_TMAX_SQL),
    (weather.run_station_anomalies, weather.STATION_ANOMALIES_SQL),
    (weather.run_weather_quality_report, weather.WEATHER_QUALITY_REPORT_SQL),
    (temperature.run_tmax_features, temperature.TMAX_FEATURES_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[f"{r.__module__.split('.')[-1]}.{r.__name__}" for r, _ in CASES])
@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_matches_reference_sql(spark, odd_dir, small_dir, which, run, sql):
    data = odd_dir if which == "odd" else small_dir
    assert_same(run(spark, data), duck(data), sql)


def test_log_load_equals_parse_of_gzip_files(spark, small_dir):
    table = logs.run_log_load(spark, small_dir)
    assert table.select("id").distinct().count() == table.count()
    assert_same(table.select(*logs.LOG_COLUMNS), duck(small_dir), logs.LOG_LOAD_SQL)
