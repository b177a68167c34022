"""Helpers for Spark sessions, shared storage and running independent Spark jobs concurrently."""

import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache
from pathlib import Path
from typing import Any, TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Return a SparkSession configured for these jobs. Omit `master` when using spark-submit."""
    builder = SparkSession.builder.appName("wattloom").config(
        map={
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
            "spark.sql.session.timeZone": "UTC",
            "spark.ui.enabled": "false",
            **(conf or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_case_sensitive_session(spark: SparkSession) -> SparkSession:
    """Return a case-sensitive clone of the session for column names derived from data.

    The clone also disables `${x}` variable substitution. The caller's session is not changed.
    """
    overrides = {
        "spark.sql.caseSensitive": "true",
        "spark.sql.variable.substitute": "false",
    }
    cloned_session = spark.newSession()
    conf_diff = spark.conf.getAll.items() - cloned_session.conf.getAll.items()
    for key, value in (dict(conf_diff) | overrides).items():
        if cloned_session.conf.isModifiable(key):
            cloned_session.conf.set(key, value)
    return cloned_session


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, named by `spark.checkpoint.dir`.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    context = spark.sparkContext
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="wattloom-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


@lru_cache(maxsize=1)
def ship_package(context: SparkContext) -> tempfile.TemporaryDirectory:
    """Distribute this package to the executors, once per application.

    Spark serves the archive from the driver, so the cache keeps its temporary directory alive for
    as long as executors may request it.
    """
    package_dir = Path(__file__).resolve().parent
    temp_dir = tempfile.TemporaryDirectory(prefix="wattloom-code-")
    zip_path = Path(temp_dir.name, f"{Path(temp_dir.name).name}.zip")
    with zipfile.ZipFile(zip_path, "w", strict_timestamps=False) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    context.addPyFile(str(zip_path))
    return temp_dir


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect `df` to the driver, raising ValueError if it has more than `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"there are more than {limit} {description}")
    return rows


def checkpoint_to_shared_dir(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like `checkpoint_to_shared_dir`, but use Parquet so join planning has accurate size statistics.

    A checkpoint retains its plan's size estimate, which is far too high after an aggregation, and
    its partitioning, which would prevent Spark from splitting skewed join keys.
    """
    path = f"{get_shared_dir(df.sparkSession)}/wattloom/interim/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run a Spark action for each item in a thread pool and return the results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)
