"""Result-table upsert, CSV stage checkpoints, table writes and exports (made-up rows)."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from frames import day
from pyspark.errors import AnalysisException
from adoptima.sources import sinks

STORED_TS = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
RUN_TS = dt.datetime(2026, 7, 2, 10, 0, tzinfo=dt.timezone.utc)


def stored_row(id_, date, sku, offer="A", optimal="10"):
    return (id_, day(date), sku, offer, Decimal("5.0000"), Decimal(optimal), Decimal("1.0000"),
            Decimal("2.0000"), Decimal("0.100000000"), Decimal("0.200000000"), Decimal("3.0000"),
            Decimal("4.0000"), STORED_TS)


def batch_row(date, sku, offer, optimal):
    return ("S1", day(date), sku, offer, 5.0, optimal, 1.0, 2.0, 0.1, 0.2, 3.0, 4.0)


BATCH_SCHEMA = (
    "customer_key string, stats_date date, sku bigint, offer_id string, current_pressure double, "
    "optimal_pressure int, expected_position double, expected_impressions double, "
    "expected_cr1 double, expected_cr2 double, expected_orders double, expected_profit double"
)


def test_csv_checkpoint_round_trip_is_exact(spark, workdir):
    schema = "id bigint, offer string, amount decimal(12,2), rate double, at timestamp_ntz, d date"
    # Made-up values that a naive CSV round trip would corrupt.
    rows = [
        (2**62 + 1, "007", Decimal("1.10"), 0.1 + 0.2, dt.datetime(2026, 1, 1, 1, 2, 3, 456789), day("2026-01-01")),
        (2, "NA", None, None, None, None),
        (3, "  spaced, \"quoted\"\nline ", Decimal("-0.01"), 1e-300, dt.datetime(2026, 1, 2), day("2026-02-03")),
        (4, "", Decimal("0.00"), -0.0, None, None),
        (5, None, None, float("inf"), None, None),
        (6, "Кириллица", None, 123456789.123456789, None, None),
    ]
    df = spark.createDataFrame(rows, schema)
    path = f"{workdir}/runs/{sinks.run_folder_name('manual run @ 2026-07-02 10:00')}/stage"
    assert "manual_run_2026-07-02_10_00" in path
    sinks.write_csv_checkpoint(df, path)
    back = sinks.read_csv_checkpoint(spark, path, df.schema)
    assert back.schema == df.schema
    assert sorted(back.collect(), key=lambda r: r["id"]) == sorted(df.collect(), key=lambda r: r["id"])
    assert sinks.checkpoint_complete(spark, path)
    assert not sinks.checkpoint_complete(spark, path + "_missing")


def test_write_modes(spark, workdir):
    df = spark.createDataFrame([(1, "a"), (1, "a")], "k int, v string")
    name = f"copy_{uuid.uuid4().hex[:8]}"
    path = f"{workdir}/tables/{name}"
    sinks.write_table(df, name, "overwrite", path)
    sinks.write_table(df, name, "append", path)
    with pytest.raises(AnalysisException):
        sinks.write_table(df, name, "errorifexists", path)
    assert spark.table(name).count() == 4
    with pytest.raises(ValueError):
        sinks.write_table(df, name, "ignore-me", path)


def values(df):
    return {(r["stats_date"].isoformat(), r["sku"]): r["optimal_pressure"] for r in df.collect()}
