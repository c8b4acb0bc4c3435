"""Evaluating computed columns once per row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, keep: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Pass the rows through a one-element ``inline`` so that the computed
    columns are evaluated exactly once per row.

    The optimizer may otherwise copy an expensive column expression (a JSON
    parse, a set of field checks) into every later filter or projection
    that reads the column, for example when it pushes a filter on that
    column below the projection that computes it. Columns named in ``keep``
    (plain input columns) pass beside the ``inline`` unchanged, so the
    rows' partitioning on them (say, by request_id after a shuffle) is still
    known to later aggregations and joins.
    """
    keep = [c for c in keep if c in df.columns]
    computed = [c for c in df.columns if c not in keep]
    if not computed:
        return df
    return df.select(*keep, F.inline(F.array(F.struct(*[F.col(c) for c in computed]))))
