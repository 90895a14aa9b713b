"""Joining large fact rows to dimension tables without a skewed shuffle.

A join on a low-cardinality key (a seller, a category type) would hash all
fact rows by that key, so one seller holding a third of the rows would land in
one task. Fact rows therefore also carry a salt, a hash of the columns that
tell them apart, and the dimension is repeated once per salt value. The plan
is the same at every size: Spark broadcasts a small dimension and shuffles a
large one, and in a shuffle a hot key is spread over as many tasks as there are
salts. The salt depends on the row alone, so a repeated task gives every row
the same one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 16
_SALT = "__salt"


def join_dimension(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str], spread: Sequence[str], salts: int = SALTS,
    how: str = "left",
) -> DataFrame:
    """Join (left, by default) of ``facts`` with the rows of a dimension that share its key (all rows, if ``on`` is empty).

    ``spread`` names the columns of ``facts`` that tell rows with the same key
    apart.
    """
    salted = facts.withColumn(_SALT, F.pmod(F.xxhash64(*spread), F.lit(salts)).cast("int"))
    repeated = dimension.withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted.join(repeated, [*on, _SALT], how).drop(_SALT)
