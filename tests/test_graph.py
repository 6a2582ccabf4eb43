import pytest
from pyspark.sql import functions as F

from reviewlens.operators.graph import connected_components


@pytest.mark.parametrize("one_task", [0, 10_000])
def test_long_chain_and_star_are_one_component_each(spark, one_task):
    chain = spark.range(1000).select(F.pmod(F.col("id") * 377, F.lit(1009)).alias("a"), F.pmod((F.col("id") + 1) * 377, F.lit(1009)).alias("b"))
    star = spark.range(2001, 2300).select(F.lit(2000).cast("long").alias("a"), F.col("id").alias("b"))
    got = connected_components(chain.unionByName(star), one_task).groupBy("component").count().collect()
    assert sorted(map(tuple, got)) == [(0, 1001), (2000, 300)]


@pytest.mark.parametrize("one_task", [-1, 10_000])
def test_no_links(spark, one_task):
    assert connected_components(spark.createDataFrame([], "a long, b long"), one_task).count() == 0


def test_names_as_nodes(spark):
    links = spark.createDataFrame([("é", "z"), ("b", "a"), ("b", "c"), ("b", "b"), ("Z", "é")], "a string, b string")
    want = [("Z", "Z"), ("a", "a"), ("b", "a"), ("c", "a"), ("z", "Z"), ("é", "Z")]
    assert [sorted(map(tuple, connected_components(links, n).collect())) for n in (0, 100)] == [want, want]
