"""Each report against its plain-SQL statement run on DuckDB over the same tables."""

import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import (
    approx,
    apr,
    costs,
    positions,
    transfers,
)
from ledgerlens.sources import Tables
from tests.oracle import assert_same, duckdb_rows


@pytest.mark.parametrize("dataset", ["small_dir", "odd_dir"])
def test_approx_active_addresses_close_to_exact(spark, request, dataset):
    tables_dir = request.getfixturevalue(dataset)
    got = {r[0]: tuple(r[1:]) for r in approx.approx_daily_active_addresses(spark, tables_dir).collect()}
    _, exact = duckdb_rows(tables_dir, approx.EXACT_DAILY_ACTIVE_ADDRESSES_SQL)
    assert set(got) == {r[0] for r in exact}
    for day, *counts in exact:
        for estimate, n in zip(got[day], counts):
            assert abs(estimate - n) <= 0.02 * n, (day, got[day], counts)


def test_active_addresses_of_a_busy_day_stay_within_two_percent(spark, small_dir):
    events = spark.range(300_000).select(
        F.timestamp_seconds(F.lit(86_400)).alias("evt_block_time"),
        F.unhex(F.substring(F.sha1(F.col("id").cast("string").cast("binary")), 1, 40)).alias("from"),
        F.unhex(F.lit("00" * 20)).alias("to"))
    row, = approx.active_addresses(events, Tables(spark, small_dir).snapshots.limit(0), "none").collect()
    assert abs(row.bsc_active - 300_000) <= 0.02 * 300_000
    assert (row.solana_active, row.total_active) == (0.0, row.bsc_active)
