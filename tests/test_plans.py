"""Query plans: built-in expressions only, pushed-down filters, map-side reduction."""

from __future__ import annotations

from clusterscope.plans import banding, profiling, scoring


def plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple")


def test_scoring_stays_in_the_jvm(spark, tables):
    text = plan(scoring.centroid_distance(spark, tables))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    # Scoring adds no shuffle.
    assert "hashpartitioning" not in text and "rangepartitioning" not in text


def test_trim_bounds_come_from_one_subquery_not_a_join(spark, tables):
    text = plan(profiling.sigma_filter_records(spark, tables))
    assert "Join" not in text and "CartesianProduct" not in text
    assert "Subquery" in text and "stddev_pop(src_bytes" in text
    assert "PushedFilters: [IsNotNull(src_bytes)]" in text


def test_top_rows_do_not_sort_everything(spark, tables):
    assert "TakeOrderedAndProject" in plan(scoring.top_anomalies(spark, tables))
    per_sensor = plan(scoring.top_anomalies_per_sensor(spark, tables))
    assert "WindowGroupLimit" in per_sensor


def test_latest_versions_reduce_before_the_shuffle(spark, tables):
    text = plan(scoring.sensor_src_bytes_stats(spark, tables))
    assert "partial_max_by" in text


def test_band_ranges_have_no_python(spark, tables):
    values = banding.usable_values(banding.value_file(spark, tables), keep=["line_id"])
    from clusterscope.operators.assign import Centres

    text = plan(banding.band_ranges(values, Centres((0, 1), ((0.0,), (100.0,)))))
    assert "Python" not in text


def test_flagship_band_report_gathers_no_lists_and_runs_no_python(spark, tables):
    text = plan(banding.band_report_fused(spark, tables))
    assert "collect_list" not in text and "Python" not in text


def test_latest_version_jobs_shuffle_scores_not_features(spark, tables):
    jobs = [scoring.sensor_anomaly_summary, scoring.daily_cluster_mix, scoring.cluster_transition_counts]
    for job in jobs:
        text = plan(job(spark, tables))
        above = text[: text.index("hashpartitioning(conn_id")]
        assert "dst_host_count" not in above and "partial_" in text


def test_last_feature_score_computes_distances_once(spark, tables):
    text = plan(scoring.last_feature_distance(spark, tables))
    assert text.count("least(") == 1
