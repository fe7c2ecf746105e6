from pyspark.sql import functions as F

from chartlake.llm.documents import row_key


def test_distinct_texts_with_null_ids_get_unique_row_keys(spark):
    docs = spark.range(400_000).select(
        F.lit(None).cast("long").alias("doc_id"), F.md5(F.hex("id")).alias("text")
    )
    assert docs.select(row_key()).distinct().count() == 400_000
