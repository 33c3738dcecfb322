"""Physical plans: counting shuffles once with no Python, filters reach the scan, bounded sides are broadcast."""

import contextlib
import io
import re

from tallyflow.plans import log


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_topic_filter_and_columns_reach_the_scan(spark, data_root):
    plan = _plan(log.running_value_totals(spark, f"{data_root}/sf0.001"))
    pushed = re.findall(r"PushedFilters: \[(.*)\]", plan)
    assert pushed and all("IsNotNull(topic)" in filters and "EqualTo(topic,letters)" in filters for filters in pushed)
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in plan
    assert "key:binary" not in plan and "timestamp:timestamp" not in plan


def test_start_offsets_are_broadcast(spark, data_root):
    plan = _plan(log.resume_read(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in plan
    assert "Python" not in plan


def test_top_k_limits_before_the_shuffle(spark, data_root):
    plan = _plan(log.top_keys_per_topic(spark, f"{data_root}/sf0.001"))
    assert plan.count("WindowGroupLimit") >= 2


def test_batch_latency_adds_up(spark, data_root):
    tables = f"{data_root}/sf0.001"
    rows = log.batch_latency(spark, tables, cap=200).orderBy("batch_id").collect()
    assert sum(row.records for row in rows) == log.batch_record_count(spark, tables).first().records
    delay = 0.0
    for row in rows:
        assert row.processing_s > 0
        delay = row.processing_s + max(delay - 2, 0)
        assert abs(row.total_delay_s - delay) < 1e-9 and row.keeps_up == (delay <= 2)


def test_block_joins_do_not_shuffle_the_log_again(spark, data_root):
    plan = _plan(log.rate_limited_batches(spark, f"{data_root}/sf0.001"))
    assert "coalesce(topic" not in plan
