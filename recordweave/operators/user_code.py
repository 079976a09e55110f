"""Passing rows through user code with Arrow-batched pandas functions.

This is the slow path, kept for logic that column expressions cannot state:
Spark ships record batches to Python workers and back, never single rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame


def transform_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn`` to each Arrow batch of ``df`` as a pandas DataFrame; ``schema`` is the output schema."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(run, schema)
