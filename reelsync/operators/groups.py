"""Skew-resistant joins and per-key operations.

A window partitioned by a key sends all rows for that key to one task. These operators avoid that by
reducing each group before the shuffle or by salting the key.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of buckets that a salted group is split into.
NUM_SALT_BUCKETS = 1024


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, agg_func: str
) -> DataFrame:
    value_columns = ", ".join(column for column in df.columns if column not in keys)
    selected = df.groupBy(*keys).agg(
        F.expr(f"{agg_func}(struct({value_columns}), {order_by}) AS _row")
    )
    return selected.selectExpr(*keys, "_row.*")


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the lowest ``order_by`` value for each key."""
    return _select_row_per_key(df, keys, order_by, "min_by")


def last_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key."""
    return _select_row_per_key(df, keys, order_by, "max_by")


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows for each key, with a 1-based ``rank`` column.

    For limits up to 1,000, Spark plans this as a window group limit that every task applies before
    the shuffle, so each task shuffles at most ``limit`` rows per key.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(f"rank <= {limit}")


def skew_join(
    df: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames where ``df`` may be skewed on the join key.

    Spark broadcasts ``other`` if it is small enough, and otherwise splits the hot key across many
    tasks. However, skew optimisation only applies to a join with its own shuffles, not one that
    shares its partitioning with an adjacent aggregation or join. Adding a hash of the key to the
    join keys prevents that reuse.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    left, right = (
        side.selectExpr("*", f"hash({', '.join(join_keys)}) AS _hash")
        for side in (df, other)
    )
    return left.join(right, ["_hash", *join_keys], how).drop("_hash")


def salt_bucket(*columns: str) -> Column:
    """Return a deterministic salt in ``[0, NUM_SALT_BUCKETS)``, stable across task retries."""
    return F.expr(f"pmod(xxhash64({', '.join(columns)}), {NUM_SALT_BUCKETS})")


def with_group_totals(
    df: DataFrame, keys: Sequence[str], salt_by: str, *aggregates: Column
) -> DataFrame:
    """Join the aggregates of each non-null key back to all of its rows.

    Rows are salted by ``salt_by``, and a group's aggregates are replicated only to its non-empty
    salt buckets, so small groups add no overhead and large ones are split.
    """
    salted = df.withColumn("_salt", salt_bucket(salt_by))
    totals_per_salt = (
        salted.groupBy(*keys)
        .agg(F.expr("collect_set(_salt) AS _salt"), *aggregates)
        .withColumn("_salt", F.explode("_salt"))
    )
    return salted.join(totals_per_salt, [*keys, "_salt"]).drop("_salt")


def join_one_to_many(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run a salted inner or left join where one ``key`` may match very many rows in ``right``.

    Adaptive execution splits neither the right side of a left join nor a key with a small input
    but a huge output. Instead, ``right`` is salted and each ``left`` row is replicated only to its
    key's non-empty salt buckets, which avoids unnecessary copies.
    """
    salted = right.withColumn("_salt", salt_bucket(*right.columns))
    salts = salted.groupBy(key).agg(F.expr("collect_set(_salt) AS _salt"))
    replicated = skew_join(left, salts, key, how).withColumn(
        "_salt", F.explode_outer("_salt")
    )
    return replicated.join(salted, [key, "_salt"], how).drop("_salt")
