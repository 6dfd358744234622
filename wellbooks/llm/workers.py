"""Python workers that can import this library."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import SparkSession

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def share_library(spark: SparkSession) -> None:
    """Let Python workers import the library from the driver's copy where they can see it,
    as in local mode. Elsewhere the library is installed or sent with ``--py-files``."""
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if ROOT not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*paths, ROOT]))


def in_pieces(batches: Iterator[pd.DataFrame], *texts: str, chars: int = 1 << 21) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in pieces whose columns ``texts`` hold about ``chars`` characters, or in
    single rows where one holds more, so that what is worked out for a piece stays small."""
    for batch in batches:
        size = sum(batch[c].str.len().fillna(0) for c in texts)
        for _, piece in batch.groupby((size.cumsum() // chars).to_numpy(), sort=False):
            yield piece.reset_index(drop=True)
