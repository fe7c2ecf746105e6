"""Join helpers that are resilient to key skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.operators.columns import unique_column_name

MAX_IN_FILTER_KEYS = 500


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join a possibly skewed `df` to a `lookup_df` that has few rows per key. Null keys never match.

    Adaptive query execution (AQE) broadcasts a small lookup table, and otherwise splits skewed
    partitions across tasks. However, it only splits a join that reads directly from two shuffles and
    whose output partitioning is not reused downstream. A table just aggregated by the key violates the
    first condition, and a later `groupBy(key)` the second. Adding the key's hash to the join keys
    matches the same rows but forces dedicated shuffles, so skew join optimization always applies.

    For low-cardinality keys, `materialize` the lookup table first. It is then broadcast in the
    initial plan, avoiding a shuffle that would concentrate the rows in a few partitions.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    hash_col = unique_column_name("_key_hash", df, lookup_df)
    key_hash = F.xxhash64(*keys)
    return (
        df.withColumn(hash_col, key_hash)
        .join(lookup_df.withColumn(hash_col, key_hash), [*keys, hash_col], how)
        .drop(hash_col)
    )


def filter_by_keys(
    scan_df: DataFrame, keys_df: DataFrame, key: str, n_buckets: int | None = None
) -> DataFrame:
    """Return the rows of `scan_df` whose key is in `keys_df`, using predicate pushdown to skip most of the table.

    Up to `MAX_IN_FILTER_KEYS` keys become an IN filter, which enables bucket pruning and uses Parquet
    Bloom filters and statistics. Larger key sets use a range filter followed by a semi join. If the
    table's `n_buckets` is given, that join shuffles only the keys.
    """
    distinct_keys_df = keys_df.select(key).dropna().distinct()
    key_values = [value for (value,) in distinct_keys_df.take(MAX_IN_FILTER_KEYS + 1)]
    if len(key_values) <= MAX_IN_FILTER_KEYS:
        return scan_df.where(F.col(key).isin(key_values))
    in_range_df = scan_df.where(
        F.col(key).between(*keys_df.agg(F.min(key), F.max(key)).first())
    )
    if n_buckets is None:
        return lookup_join(in_range_df, distinct_keys_df, key, "left_semi").select(
            scan_df.columns
        )
    return in_range_df.join(
        distinct_keys_df.repartition(n_buckets, key), key, "left_semi"
    ).select(scan_df.columns)


def merge_by_key(
    target_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Upsert `updates_df` into `target_df`, which has one row per key. Keys must not be null.

    `combine` reduces each key's rows to one. It is applied only to keys present in `updates_df`,
    so for a small load the keys are broadcast and the rest of the table passes through unchanged.
    """
    changed_keys_df = updates_df.select(*keys).distinct()
    merged_df = combine(
        target_df.join(changed_keys_df, list(keys), "left_semi").unionByName(updates_df)
    )
    return target_df.join(changed_keys_df, list(keys), "left_anti").unionByName(
        merged_df
    )
