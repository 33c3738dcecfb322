"""Each job against a plain SQL statement of what it computes, run by DuckDB."""

import tempfile

import pytest

import oracle
from tallyflow.plans import (
    log,
    streams,
    streams_sql,
)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    d = f"{data_root}/{request.param}"
    return d, oracle.duck(d)


def test_published_totals_match_sql(spark, tables):
    d, con = tables
    df = streams.publish_word_totals(spark, d).select("key", "value")
    got, want = oracle.spark_rows(df), oracle.duck_rows(con, streams_sql.PUBLISHED_TOTALS_SQL, df.columns)
    assert oracle.diff(got, want) is None, oracle.diff(got, want)
