"""Helpers for functions that Spark runs on Arrow batches."""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType


def give_back() -> None:
    """Return freed memory to the system. Python workers wait for their next task beside the Java
    process, and what they keep counts against the executor."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in the GNU C library
    if trim:
        trim(0)


def thrifty(fn: Callable) -> Callable:
    """``fn``, which maps batches to batches, with its freed memory given back at the end of the task."""
    @functools.wraps(fn)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from fn(batches)
        give_back()
    return run


def with_columns(df: DataFrame, fields: list[StructField],
                 fn: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[pa.RecordBatch, list]]],
                 keep: list[str] | None = None) -> DataFrame:
    """``df`` with the columns that ``fn`` computes from its batches.

    ``fn`` yields pairs of a batch (the input one, or some of its rows) and the new columns'
    arrays. ``keep`` names the input columns to return, all by default; an input column with the
    name of a new one is replaced.
    """
    new = {f.name for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c not in new]
    schema = StructType([df.schema[c] for c in kept] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, arrays in fn(batches):
            columns = [batch.column(batch.schema.get_field_index(c)) for c in kept]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(a) if isinstance(a, np.ndarray)
                                                        else a for a in arrays],
                                             names=schema.names)

    return df.mapInArrow(thrifty(run), schema)


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``max_bytes`` of text each; a longer text has a range of its own."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start, n = 0, len(texts)
    while start < n:
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + max_bytes, side="right")))
        yield start, end
        start = end


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every range, one range after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)
