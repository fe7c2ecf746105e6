"""An isolated Spark session for corpus jobs, so that their configuration never leaks into the caller's session.

It shares the caller's cluster, tables and checkpoint directory, and inherits the caller's configuration.
"""

from pyspark.sql import DataFrame, SparkSession

from chartlake.session import clone_session, bind_to_session

# Both sides of an Arrow transfer retain buffers sized for the largest batch seen, and larger batches
# are no faster. Steps that shuffle large volumes of text must clean up their shuffle files.
CORPUS_SPARK_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def get_corpus_session(spark: SparkSession) -> SparkSession:
    """Return a clone of `spark` with unset `CORPUS_SPARK_CONF` keys applied, or `spark` itself if all are set."""
    missing_conf = {
        key: value
        for key, value in CORPUS_SPARK_CONF.items()
        if spark.conf.get(key, None) is None
    }
    return clone_session(spark, missing_conf) if missing_conf else spark


def bind_to_corpus_session(df: DataFrame) -> DataFrame:
    """Bind the DataFrame to the session returned by `get_corpus_session`."""
    return bind_to_session(df, get_corpus_session(df.sparkSession))
