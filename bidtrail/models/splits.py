"""Deterministic train/test split."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

IS_TRAINING = "data_split = 'train'"


def data_split(id_col: str, label_col: str) -> Column:
    """Assign 'unlabelled' to null labels, 'test' to ids divisible by 5, and 'train' otherwise. Stable across runs."""
    return expr(
        f"CASE WHEN {label_col} IS NULL THEN 'unlabelled' WHEN {id_col} % 5 = 0 THEN 'test' ELSE 'train' END"
    )
