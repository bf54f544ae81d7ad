"""Tables under lasting names, replaced as a whole.

A workspace is a folder on shared storage. Publishing a table writes new files
first and then appends one line to the table's log of versions; readers take the
newest version in the log. A write that fails or is cut short adds no line, so
the table stays as it was, and old versions stay readable for jobs under way.

A table divided by a partition column may replace some of its partitions only:
the new version then names them, and the others are read from earlier versions.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.session import work_dir

SETTING = "spark.ebbtide.workspace"
_LOG = "number long, folder string, parts array<int>"


class Workspace:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    @classmethod
    def of(cls, spark: SparkSession) -> Workspace:
        """The workspace that the session names in ``spark.ebbtide.workspace``;
        without that setting a new one, which only its caller knows."""
        return cls(spark, spark.conf.get(SETTING, None) or work_dir(spark, "workspace"))

    def _versions(self, name: str) -> list:
        """Versions from the newest back to the last complete one."""
        try:
            log = self.spark.read.schema(_LOG).parquet(f"{self.folder}/{name}/versions")
            whole = log.filter("parts is null").agg(F.max("number")).first()[0]
        except AnalysisException:
            return []
        return log.filter(F.col("number") >= F.lit(whole)).orderBy(F.desc("number"), "folder").collect() if whole is not None else []

    def table(self, name: str, partition: str | None = None) -> DataFrame | None:
        """The published table, or None if there is none yet."""
        versions, taken, found = self._versions(name), [], None
        for version in versions:
            files = self.spark.read.parquet(os.path.join(self.folder, name, version["folder"]))
            if taken:
                files = files.filter(~F.col(partition).isin(taken))
            if version["parts"] is not None:
                files = files.filter(F.col(partition).isin(version["parts"]))
                taken += version["parts"]
            found = files if found is None else found.unionByName(files)
            if version["parts"] is None:
                break
        return found

    def publish(self, name: str, rows: DataFrame, partition: str | None = None, parts: list[int] | None = None) -> DataFrame:
        """Replace the table (or only its partitions ``parts``) by ``rows``."""
        folder = f"data-{uuid.uuid4().hex}"
        writer = rows.write.partitionBy(partition) if partition else rows.write
        writer.parquet(os.path.join(self.folder, name, folder))
        known = self._versions(name)
        entry = [(known[0]["number"] + 1 if known else 0, folder, parts)]
        self.spark.createDataFrame(entry, _LOG).coalesce(1).write.mode("append").parquet(f"{self.folder}/{name}/versions")
        return self.table(name, partition)

    def once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The published table; built and published if there is none yet. A job
        made of such stages goes on after the last finished one when it is run again."""
        found = self.table(name)
        return self.publish(name, build()) if found is None else found
