"""Frequent items in one pass with bounded memory (Misra-Gries summaries).

Each task keeps at most ``k`` counters over its own rows; when more would be needed,
the (k+1)-th largest counter is subtracted from all of them and those that reach zero
are dropped. A task's counters therefore undercount any item by at most W_t/(k+1),
where W_t is the task's total weight, and summing the summaries of all tasks
undercounts by at most W/(k+1) overall (Agarwal et al., "Mergeable Summaries", 2012).
With k + 1 >= 2/s every item of weight >= s·W survives with an estimate within s·W/2,
and keeping estimates >= s·W/2 drops every item lighter than s·W/2.

Only the summaries (at most k rows per task) are shuffled, instead of one row per
distinct item per task for an exact count.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.materialize import materialize


def _summaries(item_col: str, weight_col: str | None, k: int):
    import pandas as pd

    def summarize(batches):
        counters = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            if weight_col is None:
                grouped = pdf[item_col].value_counts()
            else:
                grouped = pdf.groupby(item_col, sort=False)[weight_col].sum()
            grouped = grouped.astype("int64")
            total += int(grouped.sum())
            counters = counters.add(grouped, fill_value=0).astype("int64")
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        yield pd.DataFrame({"item": counters.index.astype(object), "weight": counters.values,
                            "is_total": False})
        yield pd.DataFrame({"item": [None], "weight": [total], "is_total": [True]})
    return summarize


def frequent_items(df: DataFrame, item_col: str, support: float,
                   weight_col: str | None = None) -> DataFrame:
    """Items whose share of the total weight (row count when ``weight_col`` is None) is
    at least ``support``, with estimated weights; see the module notes for the bounds.
    Returns ``(item, weight)``; null items are ignored."""
    if not 0 < support < 1:
        raise ValueError("support must lie strictly between 0 and 1")
    k = math.ceil(2.0 / support)
    cols = [F.col(item_col).cast("string").alias(item_col)]
    if weight_col is not None:
        cols.append(F.col(weight_col).cast("bigint").alias(weight_col))
    rows = df.select(*cols).filter(F.col(item_col).isNotNull())
    if weight_col is not None:
        rows = rows.filter(F.col(weight_col).isNotNull())
    # Both the total and the items are read from the summaries; stored, they cost one pass.
    summaries = materialize(rows.mapInPandas(_summaries(item_col, weight_col, k),
                                             "item string, weight bigint, is_total boolean"), "summaries")
    merged = summaries.groupBy("is_total", "item").agg(F.sum("weight").alias("weight"))
    total = merged.filter(F.col("is_total")).agg(F.sum("weight")).scalar()
    return (merged.filter(~F.col("is_total") & (F.col("weight") * 2 >= total * F.lit(support)))
                  .select("item", F.col("weight").cast("bigint").alias("weight")))
