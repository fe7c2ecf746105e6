from chartlake.llm.documents import stored
from chartlake.llm.jobs import read_table
from chartlake.llm.sessions import (
    CORPUS_SPARK_CONF,
    get_corpus_session,
    bind_to_corpus_session,
)
from tests.support import collect_sorted_rows


def test_caller_conf_and_views_are_unchanged(spark, generated):
    original_conf = spark.conf.getAll
    docs = read_table(spark, generated, "documents")
    assert collect_sorted_rows(stored(spark.range(3).repartition(2))) == [
        (0,),
        (1,),
        (2,),
    ]
    assert (
        spark.conf.getAll == original_conf
        and spark.sql("SHOW VIEWS IN global_temp LIKE 'chartlake*'").isEmpty()
    )
    assert docs.sparkSession.conf.getAll == original_conf | CORPUS_SPARK_CONF
    assert bind_to_corpus_session(docs) is docs


def test_caller_conf_overrides_corpus_defaults(spark):
    conf_key = next(iter(CORPUS_SPARK_CONF))
    caller_session = spark.newSession()
    caller_session.conf.set(conf_key, "1024")
    caller_session.conf.set("spark.sql.shuffle.partitions", "11")
    assert [
        get_corpus_session(caller_session).conf.get(key)
        for key in (conf_key, "spark.sql.shuffle.partitions")
    ] == ["1024", "11"]


def test_dataframe_cached_by_caller_stays_cached(spark):
    cached_df = spark.range(5).selectExpr("id * 7 AS id").persist()
    try:
        assert (
            bind_to_corpus_session(cached_df).count() == 5
            and cached_df.storageLevel.useMemory
        )
    finally:
        cached_df.unpersist()
