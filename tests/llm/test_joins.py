"""Tests that broadcasts depend on measured size and that hot-key rows are never shuffled."""

import pytest
from pyspark.sql.functions import count, spark_partition_id

from tallydock.llm import joins
from tallydock.session import overridden
from tests.building import make_df
from tests.comparison import assert_rows, collect_rows
from tests.llm.samples import get_physical_plan


@pytest.mark.parametrize(("limit", "is_broadcast"), [(3200, True), (3000, False)])
def test_broadcast_size_includes_nested_values(spark, monkeypatch, limit, is_broadcast):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    df = make_df(
        "key int, parts array<struct<text: string>>", [(1, [{"text": "a" * 1000}] * 3)]
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        plan = get_physical_plan(df.join(joins.broadcast_if_small(df), "key", "left"))
    assert ("BroadcastExchange" in plan) == is_broadcast


def test_hot_key_stays_distributed_across_partitions(spark, many_tasks, monkeypatch):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 10)
    df = spark.range(0, 3000, numPartitions=10).selectExpr(
        "if(id % 3 = 0, -1, id) AS key"
    )
    sizes_df = df.filter("key != 1").groupBy("key").agg(count("*").alias("group_size"))
    joined_df = joins.GroupStats.of(sizes_df, ["key"]).attach_to(df, "left")
    assert_rows(joined_df, collect_rows(df.join(sizes_df, "key", "left")))
    assert max(
        collect_rows(joined_df.groupBy(spark_partition_id()).count(), "count")
    ) < (400,)
