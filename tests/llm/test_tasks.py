"""Tests for assigning shards to Spark tasks."""

import pyarrow as pa
from pyspark import TaskContext

from tests.llm.corpus import get_final_plan
from wattloom.llm.tasks import map_shards


def test_each_task_receives_one_complete_sorted_shard(spark):
    def describe_shard(shard: pa.Table) -> pa.Table:
        partition_id = TaskContext.get().partitionId()
        return pa.table({"task": [partition_id], "draws": [shard["draw"].to_pylist()]})

    df = spark.range(200, numPartitions=3).selectExpr("99 - id AS draw")
    result = map_shards(df, 10, describe_shard, "task long, draws array<long>")
    assert dict(result.collect()) == {
        n: list(range(n - 100, 100, 10)) for n in range(10)
    }
    assert get_final_plan(result).count("Exchange") == 1
