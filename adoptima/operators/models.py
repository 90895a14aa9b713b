"""Batch inference of user-supplied models on scenario rows.

A model is any picklable object with ``predict(frame) -> array-like`` that
maps a pandas frame of scenario rows to one value per row. It runs through
``mapInPandas``: rows travel to Python workers in Arrow batches, the model is
shipped once per task inside the closure, and the result is appended as one
double column. Models must be row-wise (their answer for a row may not
depend on the other rows of the batch), because Spark chooses the batches.
NaN results become null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def apply_model(df: DataFrame, model, output_column: str) -> DataFrame:
    """Append (or replace) ``output_column`` with ``model.predict`` of each batch."""
    base = df.drop(output_column) if output_column in df.columns else df
    schema = T.StructType(
        base.schema.fields + [T.StructField(output_column, T.DoubleType(), True)]
    )

    def predict_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.asarray(model.predict(batch), dtype="float64")
            if values.shape != (len(batch),):
                raise ValueError(
                    f"model for {output_column} returned shape {values.shape} "
                    f"for {len(batch)} rows"
                )
            out = batch.copy()
            out[output_column] = pd.Series(values, index=batch.index).where(
                ~np.isnan(values), None
            )
            yield out

    return base.mapInPandas(predict_batches, schema)


class LinearPressureModel:
    """``intercept + slope * pressure``, the simplest row-wise response model."""

    def __init__(self, intercept: float, slope: float, pressure_column: str = "candidate_pressure"):
        self.intercept = float(intercept)
        self.slope = float(slope)
        self.pressure_column = pressure_column

    def predict(self, frame: pd.DataFrame) -> np.ndarray:
        p = pd.to_numeric(frame[self.pressure_column], errors="coerce").fillna(0).to_numpy("float64")
        return self.intercept + self.slope * p


class ScaledPressureModel:
    """``scale * (1 + pressure / divisor)``: a base rate that grows with pressure."""

    def __init__(self, scale: float, divisor: float, pressure_column: str = "candidate_pressure"):
        self.scale = float(scale)
        self.divisor = float(divisor)
        self.pressure_column = pressure_column

    def predict(self, frame: pd.DataFrame) -> np.ndarray:
        p = pd.to_numeric(frame[self.pressure_column], errors="coerce").fillna(0).to_numpy("float64")
        return self.scale * (1 + p / self.divisor)
