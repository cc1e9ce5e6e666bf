from pyspark.sql import Window
from pyspark.sql import functions as F

from washlens.functions.ranking import global_rank, top_k


def test_global_rank_equals_row_number(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") * 7919 % 613).alias("score"), F.col("id").cast("string").alias("key")
    )
    order = [F.col("score").desc(), F.col("key").asc()]
    got = sorted(tuple(r) for r in global_rank(df, order).collect())
    want = sorted(tuple(r) for r in df.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "score", "key").collect())
    assert got == want


def test_top_k(spark):
    df = spark.range(0, 1000, numPartitions=5).select((F.col("id") % 97).alias("v"), F.col("id"))
    order = [F.col("v").desc(), F.col("id").asc()]
    got = [tuple(r) for r in top_k(df, order, 10).collect()]
    want = [(i + 1, r.v, r.id) for i, r in enumerate(df.orderBy(*order).limit(10).collect())]
    assert sorted(got) == sorted(want)
