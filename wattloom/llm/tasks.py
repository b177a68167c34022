"""Running Python on Arrow batches within a fixed amount of memory."""

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice, pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from wattloom.session import ship_package

SLICE_BYTES = 1 << 20
_OUTPUT_BATCH_ROWS = 4096
_SHARD_TASKS = 2000


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Cut a batch into runs of whole texts of about `max_bytes`, or one longer text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // max_bytes)) + 1
    return [slice(*bounds) for bounds in pairwise([0, *cuts.tolist(), len(texts)])]


def text_udf(
    function: Callable[..., Iterable], returns: str, max_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Make a column function of one that maps Arrow arrays, texts first, to a value per row."""
    ship_package(SparkSession.active().sparkContext)
    spark_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(spark_type)

    def by_slice(*columns: pa.Array) -> pa.Array:
        parts = (
            [column[part] for column in columns]
            for part in slice_by_bytes(columns[0], max_bytes)
        )
        return pa.concat_arrays(
            [pa.array(function(*part), arrow_type) for part in parts]
        )

    by_slice.__name__ = function.__name__
    return arrow_udf(by_slice, spark_type)


def map_texts(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], dict],
    returns: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Turn each slice of rows with a `text` into any number of rows, given as columns by name."""
    ship_package(rows.sparkSession.sparkContext)
    schema = to_arrow_schema(StructType.fromDDL(returns))

    def by_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slice_by_bytes(batch["text"], max_bytes):
                yield pa.RecordBatch.from_pydict(function(batch[part]), schema)

    by_slice.__name__ = function.__name__
    return rows.mapInArrow(by_slice, returns)


def _values(column: pa.Array) -> list:
    """Return a column's values as Python objects, and lists of numbers as NumPy arrays."""
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    numbers = column.values.to_numpy()
    return [numbers[first:end] for first, end in pairwise(column.offsets.to_pylist())]


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[list], Iterable[tuple]],
    returns: str,
) -> DataFrame:
    """Call `function` with each group's rows as named tuples; the caller bounds the groups.

    Unlike `applyInArrow`, many small groups share one Arrow batch. The partition count is fixed,
    because adaptive execution would merge partitions that are few bytes but much work.
    """
    spark, names = rows.sparkSession, rows.columns
    ship_package(spark.sparkContext)
    result_type = to_arrow_type(StructType.fromDDL(returns))

    def by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record = namedtuple("Record", names)
        records = (
            record(*row)
            for batch in batches
            for row in zip(*map(_values, batch.columns))
        )
        groups = (list(group) for _, group in groupby(records, attrgetter(*keys)))
        results = (result for group in groups for result in function(group))
        while chunk := list(islice(results, _OUTPUT_BATCH_ROWS)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, result_type))

    by_group.__name__ = function.__name__
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartition(partitions, *keys).sortWithinPartitions(*keys)
    return ordered.mapInArrow(by_group, returns)


def map_shards(
    rows: DataFrame,
    n_shards: int,
    function: Callable[[pa.Table], pa.Table],
    returns: StructType | str,
) -> DataFrame:
    """Deal rows into shards by their hash `draw`, and call `function` with each in that order.

    The Arrow table that it gets also has the `shard` number. The caller bounds the shards' size.
    Shards go to tasks by number, since hashing gives some tasks several and others none. A task
    with one shard has also read all of its input before it sends a large result back.
    """
    spark = rows.sparkSession
    ship_package(spark.sparkContext)

    def in_order(shard: pa.Table) -> pa.Table:
        return function(shard.sort_by("draw"))

    in_order.__name__ = function.__name__
    max_tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), _SHARD_TASKS)
    dealt = rows.withColumn("shard", pmod("draw", lit(n_shards)).cast("int"))
    shards = dealt.repartitionById(min(n_shards, max_tasks), "shard").groupBy("shard")
    return shards.applyInArrow(in_order, returns)
