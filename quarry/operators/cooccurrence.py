"""Counting, for pairs of groups, the members they share.

The usual self-join on the member emits one row for every pair of groups of every
member, so a member of many groups produces a quadratic burst of rows in one task.
Here each task instead counts pairs inside its own memory: members are hash-partitioned
(after de-duplication a member has at most one row per group, however active it is),
their groups are replaced by numeric ids, and every task counts the pairs of its
members in memory, flushing the partial counts when they grow past a limit.
Only (pair, count) partial sums leave a task, and Spark adds them up by pair.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.materialize import materialize

#: Pairs that a task holds at a time.
_FLUSH_PAIRS = 1_000_000

#: Memberships that one task sorts and pairs.
TASK_ROWS = 500_000


def _count_pairs():
    """The per-task counter. Everything it uses is defined inside, so it is shipped to
    the Python workers by value."""
    import numpy as np
    import pandas as pd

    def pairs_of_sorted(members: np.ndarray, groups: np.ndarray):
        """All (i < j) pairs of rows that share a member, in runs of bounded length; rows
        are sorted by member."""
        n = len(members)
        starts = np.r_[0, np.flatnonzero(members[1:] != members[:-1]) + 1]
        ends = np.r_[starts[1:], n]
        after = np.repeat(ends, ends - starts) - np.arange(n) - 1
        upto = np.r_[0, np.cumsum(after)]
        row = 0
        while row < n:
            stop = max(row + 1, int(np.searchsorted(upto, upto[row] + _FLUSH_PAIRS, "right")) - 1)
            some = after[row:stop]
            left = np.repeat(np.arange(row, stop), some)
            right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(some) - some, some)
            yield groups[left], groups[right]
            row = stop

    def count(batches):
        buffered: list[np.ndarray] = []
        size = 0
        carry = None

        def flush():
            lo = np.concatenate([p[0] for p in buffered])
            hi = np.concatenate([p[1] for p in buffered])
            buffered.clear()
            order = np.lexsort((hi, lo))
            lo, hi = lo[order], hi[order]
            first = np.flatnonzero(np.r_[True, (lo[1:] != lo[:-1]) | (hi[1:] != hi[:-1])])
            return pd.DataFrame({"a": lo[first], "b": hi[first], "n": np.diff(np.r_[first, len(lo)])})

        def add(rows):
            nonlocal size
            for a, b in pairs_of_sorted(rows["member"].to_numpy(), rows["gidx"].to_numpy(np.int64)):
                if size and size + len(a) > _FLUSH_PAIRS:
                    yield flush()
                    size = 0
                buffered.append((np.minimum(a, b), np.maximum(a, b)))
                size += len(a)

        for pdf in batches:
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if pdf.empty:
                continue
            complete = pdf["member"] != pdf["member"].iloc[-1]
            carry = pdf[~complete]
            if complete.any():
                yield from add(pdf[complete])
        if carry is not None and len(carry):
            yield from add(carry)
        if size:
            yield flush()
    return count


def shared_member_counts(memberships: DataFrame, group_col: str, member_col: str,
                         min_shared: int = 1, repeated: bool = True) -> DataFrame:
    """For each unordered pair of different groups, the number of distinct members
    belonging to both, when at least ``min_shared``. Returns ``(group_a, group_b,
    shared)`` with ``group_a < group_b`` in binary string order.

    Stored memberships that are known to be distinct can be passed with ``repeated=False``;
    no task then holds many of them to find repeats. Short rows are small in files and large
    in memory, so tasks get them by their number."""
    pairs_of = (memberships.select(F.col(group_col).alias("group"), F.col(member_col).alias("member"))
                           .filter(F.col("group").isNotNull() & F.col("member").isNotNull()))
    if repeated:
        pairs_of = materialize(pairs_of.distinct(), "memberships")
    shuffled = int(memberships.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(shuffled, pairs_of.count() // TASK_ROWS + 1)
    # A numeric id per group name: the tasks then count pairs of integers.
    # It is written out once, so that all three uses below see the same ids.
    dictionary = materialize(
        pairs_of.select("group").distinct().withColumn("gidx", F.monotonically_increasing_id()),
        "group-ids")
    coded = (pairs_of.join(dictionary, "group")
                     .select("member", "gidx")
                     .repartition(tasks, "member")
                     .sortWithinPartitions("member", "gidx"))
    partial = coded.mapInPandas(_count_pairs(), "a long, b long, n long")
    counts = (partial.groupBy("a", "b").agg(F.sum("n").alias("shared"))
                     .filter(F.col("shared") >= min_shared))
    left = dictionary.select(F.col("gidx").alias("a"), F.col("group").alias("name_a"))
    right = dictionary.select(F.col("gidx").alias("b"), F.col("group").alias("name_b"))
    named = counts.join(left, "a").join(right, "b")
    return named.select(F.least("name_a", "name_b").alias("group_a"),
                        F.greatest("name_a", "name_b").alias("group_b"),
                        F.col("shared").cast("bigint"))
