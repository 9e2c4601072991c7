"""Running a function over Arrow batches and laying texts out as flat arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Rows handled at once inside a batch, so that working memory follows them and not the batch.
ROWS_AT_ONCE = 512


def map_rows(rows: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch],
             schema: str | StructType) -> DataFrame:
    """Apply ``function`` to slices of at most ROWS_AT_ONCE rows of every partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                yield function(batch.slice(first, ROWS_AT_ONCE))
    return rows.mapInArrow(run, schema)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The column's texts, null as the empty text."""
    return [text or "" for text in batch.column(column).to_pylist()]


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All code points of the texts in a row, and where each text starts (with the end added)."""
    flat = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return flat, np.concatenate(([0], np.cumsum([len(text) for text in texts]))).astype(np.int64)


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the values between each two neighbouring bounds."""
    total = np.concatenate(([0], np.cumsum(values)))
    return total[bounds[1:]] - total[bounds[:-1]]
