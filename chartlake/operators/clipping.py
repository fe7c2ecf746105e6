"""Sigma clipping: iteratively remove outliers from each group until convergence."""

import itertools
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartlake.operators.columns import union_by_name
from chartlake.operators.joins import lookup_join
from chartlake.operators.percentiles import value_counts
from chartlake.sources.scratch import materialize

# Groups with at most this many distinct values (16 MB of arrays) are clipped in a single task.
MAX_VALUES_PER_TASK = 1_000_000

_FLOAT_TOLERANCE = 1e-9
_RESULT_SCHEMA = "passes int, kept_rows long, mean_value double, stddev_value double, low_value double, high_value double"


def sigma_clip(
    df: DataFrame,
    keys: Sequence[str],
    n_sigma: float = 3.0,
    max_values_per_task: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Sigma-clip the non-null `value` column per group of non-null keys until convergence.

    Returns one row per group with the number of `passes` that removed outliers, `kept_rows`,
    `dropped_rows`, and the mean, population standard deviation and range of the retained values.

    Clipping operates on value counts. Instrument readings have low cardinality, so a group usually
    fits in one task and all its passes run there. Larger groups are clipped in distributed passes
    until they fit or converge.
    """
    counts_df = materialize(value_counts(df, keys, "value"))
    totals_df = counts_df.groupBy(*keys).agg(F.sum("copies").alias("total_rows"))
    result_dfs = []
    for passes in itertools.count():
        mean = F.sum(F.col("value") * F.col("copies")) / F.sum("copies")
        groups_df = counts_df.groupBy(*keys).agg(
            F.count("*").alias("values"), mean.alias("mean_value")
        )
        large_groups_df = materialize(
            groups_df.where(F.col("values") > max_values_per_task).drop("values")
        )
        result_dfs.append(
            _clip_with_pandas(
                lookup_join(counts_df, large_groups_df, keys, "left_anti"),
                keys,
                n_sigma,
                passes,
            )
        )
        if large_groups_df.isEmpty():
            break
        converged_df, counts_df = _run_distributed_pass(
            lookup_join(counts_df, large_groups_df, keys, "inner"), keys, n_sigma
        )
        result_dfs.append(converged_df.withColumn("passes", F.lit(passes)))
    result_df = union_by_name(result_dfs).join(totals_df, list(keys))
    dropped_rows = (F.col("total_rows") - F.col("kept_rows")).alias("dropped_rows")
    return result_df.select(
        *keys,
        "passes",
        "kept_rows",
        dropped_rows,
        "mean_value",
        "stddev_value",
        "low_value",
        "high_value",
    )


def _run_distributed_pass(
    counts_df: DataFrame, keys: Sequence[str], n_sigma: float
) -> tuple[DataFrame, DataFrame]:
    """Clip value counts once around `mean_value`; return stats of converged groups and remaining counts of the rest."""
    value = F.col("value")
    frequency = F.col("copies")
    mean = F.col("mean_value")
    stats_df = materialize(
        counts_df.groupBy(*keys, mean).agg(
            F.sum(frequency).alias("kept_rows"),
            F.sqrt(F.sum((value - mean) ** 2 * frequency) / F.sum(frequency)).alias(
                "stddev_value"
            ),
            F.min(value).alias("low_value"),
            F.max(value).alias("high_value"),
        )
    )
    threshold = n_sigma * F.col("stddev_value") + _FLOAT_TOLERANCE
    has_outliers = (mean - F.col("low_value") > threshold) | (
        F.col("high_value") - mean > threshold
    )
    inliers_df = lookup_join(
        counts_df.drop("mean_value"), stats_df.where(has_outliers), keys, "inner"
    ).where(F.abs(value - mean) <= threshold)
    return stats_df.where(~has_outliers), materialize(
        inliers_df.select(*keys, value, frequency)
    )


def _clip_with_pandas(
    counts_df: DataFrame, keys: Sequence[str], n_sigma: float, completed_passes: int
) -> DataFrame:
    def clip_group(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        values = pdf["value"].to_numpy()
        counts = pdf["copies"].to_numpy()
        passes = completed_passes
        while True:
            mean = np.average(values, weights=counts)
            stddev = np.sqrt(np.average((values - mean) ** 2, weights=counts))
            is_outlier = np.abs(values - mean) > n_sigma * stddev + _FLOAT_TOLERANCE
            if not is_outlier.any():
                return pd.DataFrame(
                    [
                        (
                            *key,
                            passes,
                            counts.sum(),
                            mean,
                            stddev,
                            values.min(),
                            values.max(),
                        )
                    ]
                )
            values = values[~is_outlier]
            counts = counts[~is_outlier]
            passes = passes + 1

    schema = StructType(
        [*counts_df.select(*keys).schema, *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    return counts_df.groupBy(*keys).applyInPandas(clip_group, schema)
