"""Reading embedding columns into matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, vector, width) of the rows whose vector is there and holds only finite numbers."""
    vector = F.col(vector_column).cast("array<double>")
    usable = F.size(vector) > 0
    usable &= F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.where(usable).select(F.col(id_column).alias("id"), vector.alias("vector"), F.size(vector).alias("width"))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of equally long lists as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
