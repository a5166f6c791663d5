"""Apply a caller's function to every element of a column."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def map_column(
    df: DataFrame,
    column: str,
    fn: Callable[[Any], Any],
    out: str | None = None,
    return_type: DataType | str | None = None,
) -> DataFrame:
    """Add ``out`` (default: replace ``column``) holding ``fn`` of each element.

    ``fn`` may be a Column function (``Column -> Column``, for example
    :func:`wordtally.functions.text.append_suffix` or a lambda built from
    ``pyspark.sql.functions``); it then runs inside the JVM.  When
    ``return_type`` is given, ``fn`` is instead treated as a plain Python
    function of one value; rows travel to Python in Arrow batches.  Values keep
    their types, and NULL inputs give NULL outputs in that mode.
    """
    target = out or column
    if return_type is None:
        result = fn(F.col(column))
        if not isinstance(result, Column):
            raise TypeError("fn must map a Column to a Column unless return_type is given")
        return df.withColumn(target, result)

    apply = F.udf(lambda v: None if v is None else fn(v), return_type, useArrow=True)
    return df.withColumn(target, apply(F.col(column)))
