"""Operators that work under names of their own, applied to tables with columns of any name."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame


def with_any_columns(df: DataFrame, read: Sequence[str], operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """`operator` on `df`, whose columns other than those it reads carry neutral names until it is done."""
    names = {c: f"column {i}" for i, c in enumerate(df.columns) if c not in read}
    back = {new: old for old, new in names.items()}
    out = operator(df.toDF(*[names.get(c, c) for c in df.columns]))
    return out.toDF(*[back.get(c, c) for c in out.columns])
