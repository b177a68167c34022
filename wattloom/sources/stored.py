"""Parquet tables with atomic commits.

Overwriting a Parquet directory in place deletes the old rows before the new ones are durable, and
a retried append creates duplicates. Here every write goes to a new directory and becomes visible
only when a small commit file references it, so an interrupted job leaves the previous snapshot
readable. A table supports one writer at a time.
"""

import json
import time
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattloom.functions.sql import to_aliased_columns
from wattloom.operators.align import filter_by_keys
from wattloom.session import materialize_as_parquet
from wattloom.sources.files import Folder, escape_glob

LOADS_PER_PAGE = 256
MAX_DELTAS = 16
# Rewrite a partition once its deltas exceed this fraction of its rows, to bound write amplification.
MAX_DELTA_SHARE = 0.25

_PARTITION_COLUMN = "part_no"
_UNPARTITIONED = "all"
_SMALL_PARTITION_COUNT = 6


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    schema: dict | None = None
    parts: dict[str, str] = field(default_factory=dict)
    notes: dict[str, str] = field(default_factory=dict)
    part_by: str | None = None
    # For each partition, the directories and row counts of its merge-on-read deltas.
    deltas: dict[str, dict[str, int]] = field(default_factory=dict)
    keys: list[str] = field(default_factory=list)
    # Number of the commit that lists the loads preceding those in `parts`.
    earlier_page: int = 0

    def writes(self) -> set[str]:
        folders = [
            *self.parts.values(),
            *(f for dirs in self.deltas.values() for f in dirs),
        ]
        return {folder.split("/")[0] for folder in folders}


class StoredTable:
    """A table stored in its own directory and written by either appends or upserts.

    `part_by` is a low-cardinality integer partition expression over the key columns, such as a
    date's month. An upsert reads only the partitions that contain its keys.
    """

    def __init__(self, spark: SparkSession, path: str, part_by: str | None = None):
        self.spark = spark
        self.path = path
        self._part_by = part_by
        self._newest_seen = 0
        self._own_writes: set[str] = set()
        self._superseded: dict[str, float] = {}

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._has_commit(1)

    def notes(self) -> dict[str, str]:
        """Return the user metadata stored with the latest commit."""
        return self._head().notes

    def read(self) -> DataFrame:
        """Return the current snapshot of the table. Later writes do not affect the result."""
        head = self._head(all_pages=True)
        if head.schema is None:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        return self._rows(head, {*head.parts, *head.deltas})

    def matching(self, keys: DataFrame) -> DataFrame:
        """Return the rows that match a row of `keys`, using partition pruning."""
        head = self._head_to_extend()
        keys = materialize_as_parquet(keys.distinct())
        return filter_by_keys(self._rows(head, set(self._sizes(keys))), keys, "semi")

    def replace(self, rows: DataFrame, **notes: str) -> None:
        """Overwrite the table's data, schema and user metadata."""
        number = self._head().number
        schema = rows.schema.jsonValue()
        self._commit(_Commit(number, schema, self._write(rows), notes))

    def append(self, rows: DataFrame, load_id: str | None = None) -> DataFrame:
        """Append rows, creating the table if needed, and return them as stored.

        Repeating a `load_id` from the last `LOADS_PER_PAGE` loads is a no-op, so retries are safe.
        Each load has its own directory; `table.replace(table.read())` compacts them.
        """
        head = self._head_to_extend()
        if self._part_by or head.deltas:
            raise ValueError("a table in parts is merged into, not appended to")
        schema = head.schema or rows.schema.jsonValue()
        load_key = f"load:{load_id or uuid.uuid4().hex}"
        folder = head.parts.get(load_key) or self._numbered(
            head.earlier_page
        ).parts.get(load_key)
        if folder is None:
            (folder,) = self._write(self._conform(rows, schema)).values()
            if len(head.parts) >= LOADS_PER_PAGE:
                head = replace(head, parts={}, earlier_page=head.number)
            self._commit(
                replace(head, schema=schema, parts=head.parts | {load_key: folder})
            )
        return self._scan(schema, [folder])

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        cleared: DataFrame | None = None,
        **notes: str,
    ) -> None:
        """Delete all stored rows whose key appears in `rows` or `cleared`, and insert `rows`.

        Small changes are written as deltas and merged with their partition on read.
        """
        head = self._head_to_extend()
        has_appends = any(partition.startswith("load:") for partition in head.parts)
        if has_appends or (head.deltas and head.keys != list(keys)):
            raise ValueError(f"{self.path} was not written by the keys {keys}")
        self._conform(rows, head.schema or rows.schema.jsonValue())
        if not head.parts:
            self.replace(rows, **head.notes | notes)
            return
        changes = rows.selectExpr("*", "false AS _cleared")
        if cleared is not None:
            tombstones = cleared.selectExpr(*keys, "true AS _cleared")
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = materialize_as_parquet(
            changes.selectExpr("*", f"{head.number + 1}L AS _commit")
        )
        change_counts = self._sizes(changes)
        if change_counts or notes.items() - head.notes.items():
            head = replace(head, keys=list(keys), notes=head.notes | notes)
            self._commit(self._with_changes(head, changes, change_counts))

    def unused_folders(self) -> list[str]:
        """List directories of superseded or uncommitted writes for a retention policy to expire."""
        referenced = self._head(all_pages=True).writes()
        data_dir = Folder(self.spark, f"{self.path}/data")
        return [
            f"{data_dir.path}/{name}"
            for name in data_dir.names()
            if name not in referenced
        ]

    def expire_own_writes(self, seconds: float) -> None:
        """Delete directories that this instance wrote and superseded at least `seconds` ago.

        DataFrames read before that cutoff may fail afterwards.
        """
        for name, superseded_at in list(self._superseded.items()):
            if time.monotonic() - superseded_at >= seconds:
                folder = self.spark._jvm.org.apache.hadoop.fs.Path(
                    f"{self.path}/data/{name}"
                )
                folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(
                    folder, True
                )
                self._superseded.pop(name, None)

    def _with_changes(
        self, head: _Commit, changes: DataFrame, counts: dict[str, int]
    ) -> _Commit:
        """Write deltas, compacting them if too many and rewriting the partition if too large."""
        base_folders = [head.parts[p] for p in counts if p in head.parts]
        base_counts = self._sizes(self._scan(head.schema, base_folders))
        delta_counts = {
            p: n + sum(head.deltas.get(p, {}).values()) for p, n in counts.items()
        }
        to_rewrite = {
            p
            for p in counts
            if delta_counts[p] > MAX_DELTA_SHARE * base_counts.get(p, 0)
        }
        delta_partitions = counts.keys() - to_rewrite
        partitions = {
            p: folder for p, folder in head.parts.items() if p not in to_rewrite
        }
        deltas = {p: dirs for p, dirs in head.deltas.items() if p not in to_rewrite}
        if to_rewrite:
            merged_df = self._rows(head, to_rewrite, self._within(changes, to_rewrite))
            partitions |= self._write(
                merged_df, rebalance=len(to_rewrite) > _SMALL_PARTITION_COUNT
            )
        if delta_partitions:
            to_compact = {
                p for p in delta_partitions if len(deltas.get(p, ())) >= MAX_DELTAS
            }
            delta_df = self._within(changes, delta_partitions).unionByName(
                self._deltas(head, to_compact)
            )
            for p, folder in self._write(delta_df).items():
                retained_deltas = {} if p in to_compact else deltas.get(p, {})
                deltas[p] = retained_deltas | {
                    folder: delta_counts[p] - sum(retained_deltas.values())
                }
        return replace(head, parts=partitions, deltas=deltas)

    def _rows(
        self, head: _Commit, parts: set[str], new_changes: DataFrame | None = None
    ) -> DataFrame:
        """Merge partitions with their deltas and `new_changes`, keeping each key's latest rows."""
        base_df = self._scan(
            head.schema, (head.parts[p] for p in parts if p in head.parts)
        )
        if new_changes is None and head.deltas.keys().isdisjoint(parts):
            return base_df
        changes = self._deltas(head, parts)
        changes = changes if new_changes is None else changes.unionByName(new_changes)
        latest_commits = changes.groupBy(*head.keys).agg(
            *to_aliased_columns(_commit="max(_commit)")
        )
        upserted_df = filter_by_keys(
            changes.filter("NOT _cleared"), latest_commits, "semi"
        )
        unchanged_df = filter_by_keys(base_df, changes.select(*head.keys), "anti")
        return unchanged_df.unionByName(upserted_df.drop("_cleared", "_commit"))

    def _deltas(self, head: _Commit, parts: Iterable[str]) -> DataFrame:
        schema = (
            StructType.fromJson(head.schema)
            .add("_cleared", "boolean")
            .add("_commit", "long")
        )
        folders = (
            folder for partition in parts for folder in head.deltas.get(partition, ())
        )
        return self._scan(schema.jsonValue(), folders)

    @cached_property
    def _commits(self) -> Folder:
        return Folder(self.spark, f"{self.path}/_commits")

    def _has_commit(self, number: int) -> bool:
        return self._commits.has(f"{number:012}.json")

    def _numbered(self, number: int) -> _Commit:
        if not number:
            return _Commit()
        return _Commit(**json.loads(self._commits.read_text(f"{number:012}.json")))

    def _head(self, all_pages: bool = False) -> _Commit:
        """Find the latest commit by exponential search, without listing the commit directory."""
        number, step = self._newest_seen, 1
        while step:
            found = self._has_commit(number + step)
            number, step = (number + step, 2 * step) if found else (number, step // 2)
        self._newest_seen = number
        head = page = self._numbered(number)
        while all_pages and page.earlier_page:
            page = self._numbered(page.earlier_page)
            head.parts.update(page.parts)
        return head

    def _head_to_extend(self) -> _Commit:
        head = self._head()
        if head.schema and head.part_by != self._part_by:
            raise ValueError(
                f"{self.path} is kept in parts by {head.part_by}, not {self._part_by}"
            )
        return head

    def _commit(self, updated_head: _Commit) -> None:
        """Write `updated_head` as the next commit. Fails if another writer has committed first."""
        commit = replace(
            updated_head, number=updated_head.number + 1, part_by=self._part_by
        )
        self._commits.create_text(
            f"{commit.number:012}.json", json.dumps(asdict(commit))
        )
        if not commit.earlier_page:
            self._superseded |= dict.fromkeys(
                self._own_writes - commit.writes(), time.monotonic()
            )
        self._own_writes &= commit.writes()

    def _sizes(self, rows: DataFrame) -> dict[str, int]:
        counts = rows.groupBy(
            *to_aliased_columns(part=self._part_by or f"'{_UNPARTITIONED}'")
        ).count()
        return {str(partition): count for partition, count in counts.collect()}

    def _within(self, rows: DataFrame, parts: set[str]) -> DataFrame:
        return (
            rows.filter(f"({self._part_by}) IN ({', '.join(parts)})")
            if self._part_by
            else rows
        )

    def _conform(self, rows: DataFrame, schema: dict) -> DataFrame:
        expected_types = {
            f.name: f.dataType.simpleString() for f in StructType.fromJson(schema)
        }
        if dict(rows.dtypes) != expected_types:
            mismatches = sorted(set(rows.dtypes) ^ set(expected_types.items()))
            raise ValueError(
                f"rows and table {self.path} differ in the columns {mismatches}"
            )
        return rows

    def _scan(self, schema: dict, folders: Iterable[str]) -> DataFrame:
        paths = [
            escape_glob(f"{self.path}/data/{folder}") for folder in sorted(folders)
        ]
        if not paths:
            return self.spark.createDataFrame([], StructType.fromJson(schema)).filter(
                "false"
            )
        return self.spark.read.schema(StructType.fromJson(schema)).parquet(*paths)

    def _write(self, rows: DataFrame, rebalance: bool = True) -> dict[str, str]:
        """Write rows to a new directory and return each partition's relative path."""
        write_id = uuid.uuid4().hex
        output_path = f"{self.path}/data/{write_id}"
        self._own_writes.add(write_id)
        if not self._part_by:
            rows.write.parquet(output_path)
            return {_UNPARTITIONED: write_id}
        partitioned_df = rows.selectExpr("*", f"{self._part_by} AS {_PARTITION_COLUMN}")
        if rebalance:
            # Avoid one file per task per partition. Large partitions are still split across tasks.
            partitioned_df = partitioned_df.hint("rebalance", _PARTITION_COLUMN)
        partitioned_df.write.partitionBy(_PARTITION_COLUMN).parquet(output_path)
        return {
            entry.removeprefix(f"{_PARTITION_COLUMN}="): f"{write_id}/{entry}"
            for entry in Folder(self.spark, output_path).names()
            if entry.startswith(f"{_PARTITION_COLUMN}=")
        }
