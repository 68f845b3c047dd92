"""Physical plans: column pruning, pushed filters, no Python in SQL-expressible jobs,
partial aggregation and map-side top-per-group limits."""

from __future__ import annotations

import pytest

from quarry.plans import comments, logs, pageviews, text, weather


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_average_score_reads_two_columns(spark, small_dir):
    plan = plan_of(comments.average_score(comments.load(spark, small_dir)))
    assert "ReadSchema: struct<subreddit:string,score:bigint>" in plan
    assert "partial_avg" in plan


def test_weather_etl_pushes_filters(spark, small_dir):
    plan = plan_of(weather.weather_etl(weather.load(spark, small_dir)))
    assert "EqualTo(observation,TMAX)" in plan and "IsNull(qflag)" in plan and "StringStartsWith(station,CA)" in plan


@pytest.mark.parametrize("job,module", [
    (text.word_count, text), (logs.log_parse, logs), (logs.log_correlation, logs),
    (pageviews.hourly_top_pages, pageviews), (weather.temp_range, weather),
])
def test_no_python_evaluation(spark, small_dir, job, module):
    plan = plan_of(job(module.load(spark, small_dir)))
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("job,module", [(pageviews.hourly_top_pages, pageviews), (weather.temp_range, weather),
                                        (comments.top_comment_per_subreddit, comments)])
def test_top_per_group_limits_before_the_shuffle(spark, small_dir, job, module):
    plan = plan_of(job(module.load(spark, small_dir)))
    assert plan.count("WindowGroupLimit") >= 2
