"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def content_key(*cols: str | Column) -> Column:
    """A 96-bit key of the given columns, equal for equal values; nulls are allowed."""
    return F.struct(F.xxhash64(*cols).alias("a"), F.hash(*cols).alias("b"))


def unused_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores in front until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def utf8_bytes(texts: pa.Array) -> Iterable[bytes]:
    """The UTF-8 bytes of each text; null gives no bytes."""
    return (x or b"" for x in texts.cast(pa.binary()).to_pylist())


def by_size(batch: pa.RecordBatch, text_col: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch``, each with texts of about ``max_bytes`` in all, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False)
    ends = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // max_bytes)) + 1
    for first, end in zip([0, *ends.tolist()], [*ends.tolist(), batch.num_rows], strict=True):
        if end > first:
            yield batch.slice(first, end - first)
