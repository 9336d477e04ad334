"""Vector columns: which rows can be compared, and their unit vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def comparable(vectors: DataFrame) -> DataFrame:
    """Rows whose embedding has a direction, with ``dims``, its length.

    Leaves out null, empty and zero vectors and those with null, infinite or NaN components.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return (vectors.where(finite & F.exists("embedding", lambda x: x != 0))
            .withColumn("dims", F.size("embedding")))


def unit_rows(column: pd.Series) -> np.ndarray:
    """A matrix of unit vectors in double precision, one row for each embedding."""
    rows = np.stack(column.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps squares in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
