"""Equi-joins that handle skewed join keys.

None of them forces a broadcast: Spark broadcasts a side only when its size is under the session's
threshold, and shuffles it otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propmart.functions.quoting import identifier
from propmart.sources.scratch import stage


def balanced_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with a plan that lets adaptive query execution (AQE) split skewed partitions.

    Spark splits a skewed join partition only if both sides come directly from a shuffle and
    nothing downstream reuses that partitioning. An adjacent aggregation or join on the same key
    silently prevents this. Adding the key's hash to the condition gives the join its own shuffles
    without changing the result. Inner joins can split both sides, other joins only the left.
    """
    key_hash = f"xxhash64({', '.join(map(identifier, on))}) AS _key_hash"
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if mismatched := [key for key in on if left_types.get(key) != right_types.get(key)]:
        raise TypeError(
            f"join keys must have one type on both sides: {', '.join(mismatched)}"
        )
    left = left.selectExpr("*", key_hash)
    right = right.selectExpr("*", key_hash)
    return left.join(right, [*on, "_key_hash"], how).drop("_key_hash")


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    block_rows: int = 128,
) -> DataFrame:
    """Run a salted inner or left join on keys that may be skewed on both sides.

    Spark balances tasks by input size, but such a key turns a small input into a huge output. Its
    ``right`` rows are hashed into blocks of about ``block_rows`` and its ``left`` rows replicated
    to every block, keeping output proportional to input. ``right`` is read several times.
    """
    block_counts = right.groupBy(*on).agg(
        F.expr(f"int(ceil(count(*) / {block_rows})) AS _blocks")
    )
    skewed_keys = stage(block_counts.filter("_blocks > 1"))
    if skewed_keys.isEmpty():
        return balanced_join(left, right, on, how)

    num_blocks = "coalesce(_blocks, 1)"
    replicated_left = balanced_join(left, skewed_keys, on, "left").selectExpr(
        "*", f"explode(sequence(0, {num_blocks} - 1)) AS _block"
    )
    salted_right = balanced_join(right, skewed_keys, on, "left").selectExpr(
        "* EXCEPT (_blocks)",
        f"pmod(hash(*), {num_blocks}) AS _block",
        "true AS _matched",
    )
    # Use a sort-merge join: a broadcast join would keep all replicas of a row in one task.
    joined_df = balanced_join(
        replicated_left, salted_right.hint("merge"), [*on, "_block"], how
    )
    # A replica assigned to an empty block must not be returned as an unmatched row.
    return joined_df.filter("_matched OR _blocks IS NULL").drop(
        "_block", "_blocks", "_matched"
    )


def join_hierarchy(
    child: DataFrame, parents: Sequence[tuple[DataFrame, str]]
) -> DataFrame:
    """Inner join each ``(parent, key)`` in turn, dropping orphan rows."""
    for parent, key in parents:
        child = balanced_join(child, parent, [key])
    return child


def lookup_left(
    df: DataFrame, dim: DataFrame, on: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``columns`` from ``dim``, which has one row per key; unmatched rows get nulls."""
    return balanced_join(df, dim.select(*on, *columns), on, "left")


def left_join_children(
    df: DataFrame, children: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join ``df`` to its ``children`` (one-to-many); unmatched rows get nulls.

    Implemented as the union of an inner join and an anti join because the skew is on the right
    side, which Spark cannot split in a left join.
    """
    unmatched_df = balanced_join(df, children.select(*on).distinct(), on, "left_anti")
    return balanced_join(df, children, on).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def bridge_pairs(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join ``left`` and ``right`` on ``join_keys``, drop the keys and return the distinct pairs."""
    return (
        many_to_many_join(left.distinct(), right.distinct(), join_keys)
        .drop(*join_keys)
        .distinct()
    )


def count_children(
    df: DataFrame, children: DataFrame, key: str, output_col: str = "child_count"
) -> DataFrame:
    """Add the count of matching ``children``, or 0 if none. ``df`` must be unique on ``key``."""
    counts = children.groupBy(key).agg(F.expr(f"count(*) AS {identifier(output_col)}"))
    return df.join(counts, key, "left").fillna({output_col: 0})
