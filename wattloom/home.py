"""A deployment's root directory, which holds the data passed between pipeline stages."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from wattloom.functions.values import to_period_key
from wattloom.models.registry import Registry
from wattloom.session import get_shared_dir
from wattloom.sources.files import Folder
from wattloom.sources.landing import LandingFolder
from wattloom.sources.raw_tables import RawTables
from wattloom.sources.stored import StoredTable

PERIOD_CONFIG_KEY = "spark.wattloom.tables.period"


class Home:
    """The tables and directories under one root path, listed in pipeline order.

    If no path is given, a new one is generated under the cluster's shared directory and logged.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        if path is None:
            path = f"{get_shared_dir(spark)}/wattloom/{uuid.uuid4().hex}"
            logging.getLogger(__name__).info("tables of this run are kept in %s", path)
        self.spark = spark
        self.path = path
        self._period = spark.conf.get(PERIOD_CONFIG_KEY, "month")
        self._opened: dict[tuple, StoredTable] = {}
        self.responses = self.table("responses")
        self.landing = LandingFolder(spark, f"{path}/landing")
        self.raw = RawTables(spark, f"{path}/raw")
        self.unreadable_lines = self.table("unreadable_lines")
        self.features = self.table("features", dated_by="market_date")
        self.runs = self.table("runs")
        self.registry = Registry(self.runs, f"{path}/models")
        self.replay = self.table("replay")
        self.set_aside = self.table("set_aside")
        self.rejections = self.table("rejections")
        self.predictions = self.table("predictions")

    def table(self, name: str, dated_by: str | None = None) -> StoredTable:
        """Open a stored table. Merge targets are partitioned by the period of `dated_by`."""
        partition_expr = to_period_key(dated_by, self._period) if dated_by else None
        table = StoredTable(self.spark, f"{self.path}/tables/{name}", partition_expr)
        return self._opened.setdefault((name, partition_expr), table)

    def expire_own_writes(self, retention_seconds: float) -> None:
        """Delete table directories this instance wrote, once superseded for `retention_seconds`."""
        for table in list(self._opened.values()):
            table.expire_own_writes(retention_seconds)

    def sql(self, query: str) -> DataFrame:
        """Run a Spark SQL query, registering the raw and stored tables it references by name."""
        query_lower = query.lower()
        for name in self.raw.names():
            if name.lower() in query_lower:
                self.raw.register(name)
        for name in Folder(self.spark, f"{self.path}/tables").names():
            if name in query_lower and self.table(name).exists():
                self.table(name).read().createOrReplaceTempView(name)
        return self.spark.sql(query)
