"""Archives in offset blocks: whole, without copies, and opened only from the block a consumer needs."""

import contextlib
import io
import re

import pytest

import oracle
from tallyflow.operators import archive
from tallyflow.operators import log as L
from tallyflow.plans import retention
from tallyflow.session import work_path
from tallyflow.sources.tables import read_table


@pytest.fixture
def tables(data_root):
    return f"{data_root}/odd"


def _sorted(df):
    return oracle.spark_rows(df.select(*L.RECORD_KEY, "key", "value", "timestamp"))


def test_resumed_read_opens_only_later_blocks(spark, tables):
    log, ledger = read_table(spark, tables, "message_log"), read_table(spark, tables, "offset_ledger")
    path = work_path(spark, "archive")
    archive.write_archive(log, path, block_offsets=500)
    assert _sorted(archive.read_archive(spark, path)) == _sorted(L.records(log))
    assert oracle.spark_rows(archive.archived_bounds(spark, path)) == oracle.spark_rows(L.bounds(log))

    starts = L.group_starts(log, ledger, "tally-main")
    resumed = archive.read_archive(spark, path, starts)
    assert _sorted(resumed) == _sorted(L.records(L.from_starts(log, starts)))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        resumed.explain("formatted")
    folders = re.findall(r"PartitionFilters: \[(.*)\]", out.getvalue())
    assert len(folders) == 1 and re.search(r"offset_block#\d+L? >= ", folders[0]), folders


def test_an_empty_archive_and_no_positions(spark, tables):
    log = read_table(spark, tables, "message_log")
    path = work_path(spark, "archive")
    archive.write_archive(log.limit(0), path)
    starts = L.bounds(log).withColumnRenamed("earliest", "start_offset")
    assert archive.read_archive(spark, path).count() == 0
    assert archive.read_archive(spark, path, starts).count() == 0


def test_groups_read_the_same_after_trimming(spark, tables):
    log, ledger = read_table(spark, tables, "message_log"), read_table(spark, tables, "offset_ledger")
    path = work_path(spark, "trimmed")
    report = retention.trim_consumed_log(spark, tables, path)
    trimmed = archive.read_archive(spark, path)
    assert trimmed.count() == sum(row.kept for row in report.collect())
    for (group,) in ledger.select("group_id").distinct().collect():
        before = L.from_starts(log, L.group_starts(log, ledger, group))
        after = archive.read_archive(spark, path, L.group_starts(trimmed, ledger, group))
        assert _sorted(after) == _sorted(L.records(before)), group


def test_rewinding_saves_positions_and_keeps_other_rows(spark, tables):
    ledger = read_table(spark, tables, "offset_ledger")
    path = work_path(spark, "ledger")
    retention.rewind_group_to_time(spark, tables, since="2000-01-01 00:00:00+00:00", ledger_path=path)
    saved = {tuple(row[:3]): row[3] for row in spark.read.parquet(path).select("group_id", "topic", "partition", "next_offset").collect()}
    oldest = {(row.topic, row.partition): row.earliest for row in L.bounds(read_table(spark, tables, "message_log")).collect()}
    assert {at[1:]: offset for at, offset in saved.items() if at[0] == "tally-main" and at[1] == "letters"}.items() >= {
        at: offset for at, offset in oldest.items() if at[0] == "letters"
    }.items()
    for row in L.saved_positions(ledger).where("group_id != 'tally-main' or topic != 'letters'").collect():
        assert saved[row.group_id, row.topic, row.partition] == row.next_offset
