"""Small hand-built source tables for unit tests (all values are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from adoptima.sources.schemas import SOURCE_SCHEMAS
from adoptima.sources.tables import Sources


def D(value) -> Decimal:
    return Decimal(str(value))


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = SOURCE_SCHEMAS[name]
    tuples = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
    return spark.createDataFrame(tuples, schema)


def sales_row(**overrides) -> dict:
    row = {
        "id": 1, "date_load": ts("2026-01-02 08:00:00"), "customer_key": "S1",
        "company_name": "Shop", "name": "Product", "sku": 3_000_000_001,
        "date_period": day("2026-01-01"), "revenue": D("1000.0000"), "ordered_units": 10,
        "position_category": D("50.1234"), "hits_view": 1200, "hits_view_pdp": 600,
        "hits_view_search": 1000, "hits_tocart": 40, "hits_tocart_pdp": 20,
        "session_view": 500, "session_view_pdp": 300, "session_view_search": 400,
        "conv_tocart": D("4.0000"), "conv_tocart_pdp": D("4.5000"), "conv_tocart_search": D("5.0000"),
    }
    row.update(overrides)
    return row


def sources(spark: SparkSession, **tables: list[dict]) -> Sources:
    """Sources from row lists; tables not given are empty."""
    frames = {name: table(spark, name, tables.get(name, [])) for name in SOURCE_SCHEMAS}
    return Sources(**frames)
