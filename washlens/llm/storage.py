"""Intermediate tables on the cluster's shared storage, and the batches that Python functions get of them."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import wraps

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from washlens.plans.session import fresh_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a new folder on shared storage and return the table read back.

    Later steps then start from files that survive a lost executor, and the planner knows the
    table's real size when it chooses how to join it.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_new"
    return name


#: Rows of one or two keys that may be sent to every executor: about 100 MB.
SMALL_ROWS = 4_000_000


def small_or_shuffled(keys: DataFrame) -> DataFrame:
    """``keys``, a stored table of one or two key columns, marked for broadcast if it is small.

    A large table beside a few keys then stays where it is; beyond ``SMALL_ROWS`` the planner
    shuffles both sides.
    """
    return F.broadcast(keys) if keys.count() <= SMALL_ROWS else keys


def in_pieces(batches: Iterator[pd.DataFrame | pd.Series], rows: int = 1000) -> Iterator[pd.DataFrame | pd.Series]:
    """The same rows in batches of at most ``rows``, so that what a function makes of long texts doesn't pile up."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start : start + rows]


def give_back_memory() -> None:
    """Return memory that nothing uses to the system. Arrow and the C library keep it for themselves otherwise."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (trim := getattr(ctypes.CDLL(None), "malloc_trim", None)):
        trim(0)


def leaving_no_memory(function: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``function`` over batches, whose worker holds no more memory after a task than before it.

    Python workers live on after a task. What they keep is missing to the steps that follow.
    """

    @wraps(function)
    def run(batches: Iterator) -> Iterator:
        yield from function(batches)
        give_back_memory()

    return run
