"""Patient segmentation using k-means clustering."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Z-scores are clipped so that a single outlier patient cannot form its own cluster.
MAX_ABS_Z_SCORE = 3.0


def with_segments(
    df: DataFrame, features: Sequence[str], segments: int, seed: int
) -> DataFrame:
    """Add a `segment` column by clustering the standardised non-null features. `df` is read several times."""
    feature_stats = df.agg(
        *(
            F.struct(
                F.avg(name).alias("mean"), F.stddev_pop(name).alias("spread")
            ).alias(name)
            for name in features
        ),
    ).first()
    if not any(feature_stats[name].spread for name in features):
        return df.withColumn("segment", F.lit(0))

    def clipped_z_score(name: str) -> Column:
        z_score = F.try_divide(
            F.col(name) - feature_stats[name].mean, F.lit(feature_stats[name].spread)
        )
        filled_z_score = F.zeroifnull(F.nanvl(z_score, F.lit(0.0)))
        return F.least(
            F.greatest(filled_z_score, F.lit(-MAX_ABS_Z_SCORE)), F.lit(MAX_ABS_Z_SCORE)
        )

    vectors_df = df.withColumn(
        "_scores", array_to_vector(F.array(*map(clipped_z_score, features)))
    )
    kmeans = KMeans(
        k=segments,
        seed=seed,
        maxIter=50,
        tol=1e-2,
        featuresCol="_scores",
        predictionCol="segment",
    )
    return kmeans.fit(vectors_df).transform(vectors_df).drop("_scores")
