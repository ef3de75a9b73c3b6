"""Plan shape: pushdown, one scan, partial aggregation, no Python on the data path."""

from tallyflow import catalog


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_plan_is_jvm_only_with_partial_aggregation(spark, sf001):
    plan = plan_text(catalog.word_count(spark, sf001))
    assert "Python" not in plan
    assert plan.count("HashAggregate") >= 2


def test_log_analysis_scans_once(spark, sf001):
    plan = plan_text(catalog.log_analysis(spark, sf001))
    assert plan.count("FileScan parquet") == 1
    assert "Expand" in plan


def test_call_filter_reaches_the_scan(spark, sf001):
    plan = plan_text(catalog.exclaim_requests(spark, sf001))
    assert "PushedFilters: [IsNotNull(function), EqualTo(function,exclaim)]" in plan


def test_reach_reads_only_needed_columns(spark, sf001):
    plan = plan_text(catalog.url_reach(spark, sf001))
    assert "Python" not in plan
    assert "shared_at" not in plan and "followed_at" not in plan and "requested_at" not in plan


BATCH_QUERIES = [
    "word_count", "word_count_cleaned", "word_count_space_split", "records_per_file", "input_word_counter",
    "line_tokens", "cleaned_lines", "running_count", "count_report_lines", "counts_preview", "top_words",
    "approx_vocabulary_size", "approx_top_words", "log_analysis", "rejected_log_lines", "log_fields",
    "legacy_log_keys", "url_reach", "reach_all_urls", "top_reach_urls", "follower_lists", "sharer_lists",
    "request_sharers", "reach_paths", "reach_audience", "follower_counts", "k_hop_reach", "approx_url_reach",
    "approx_reach_all_urls", "exclaim_requests", "unrouted_calls", "decoded_messages", "topic_word_counts",
]


def test_no_cross_joins_and_no_python_on_batch_paths(spark, sf001):
    for name in BATCH_QUERIES:
        plan = plan_text(getattr(catalog, name)(spark, sf001))
        assert "CartesianProduct" not in plan, name
        assert "BroadcastNestedLoopJoin" not in plan, name
        assert "Python" not in plan and "ArrowEval" not in plan, name
