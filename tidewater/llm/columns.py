"""Keep an input's columns through operators that add columns of their own."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame


def keeping_columns(docs: DataFrame, used: Collection[str], operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What `operator` makes of `docs`, with the columns of `docs` only.

    It sees all columns but the `used` ones under other names, so none has the name of one that it adds.
    """
    names = [c if c in used else f"other_{i}" for i, c in enumerate(docs.columns)]
    return operator(docs.toDF(*names)).select(*names).toDF(*docs.columns)
