"""Parquet tables whose parts are replaced whole, while nothing that was written is ever deleted."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class VersionedTable:
    """A table at ``root``, partitioned by the columns ``partition_by``, whose first one divides it into parts.

    Every write goes to a folder of its own. A small file in ``versions`` then says for each part which
    write holds it, so a write counts as a whole or not at all: one that fails leaves the table as it was and can be tried
    again. The newest of these files is the table. One job may write to a table at a time; readers aren't disturbed.
    """

    root: str
    schema: T.StructType
    partition_by: tuple[str, ...]

    def replace(self, rows: DataFrame, parts: Iterable[str]) -> None:
        """Make ``rows`` the content of ``parts``; a part without rows becomes empty."""
        write, held = uuid.uuid4().hex, self.parts(rows.sparkSession)
        rows.select(*self.schema.fieldNames()).write.partitionBy(*self.partition_by).parquet(f"{self.root}/data/write={write}")
        number = max(self._numbers(rows.sparkSession), default=0) + 1
        files, path = self._files(rows.sparkSession, f"versions/{number}.json")
        stream = files.create(path, False)
        stream.write(bytearray(json.dumps(held | dict.fromkeys(parts, write)), "utf-8"))
        stream.close()

    def parts(self, spark: SparkSession) -> dict[str, str]:
        """The write that holds each part."""
        numbers = self._numbers(spark)
        if not numbers:
            return {}
        files, path = self._files(spark, f"versions/{max(numbers)}.json")
        stream = files.open(path)
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        return json.loads(text)

    def read(self, spark: SparkSession) -> DataFrame:
        """The table as it is now; only folders of current parts are opened, and filters on partition columns leave out more."""
        held = self.parts(spark)
        if not held:
            return spark.createDataFrame([], self.schema)
        rows = spark.read.schema(T.StructType([*self.schema.fields, T.StructField("write", T.StringType())])).parquet(f"{self.root}/data")
        current = F.concat_ws("/", "write", F.col(self.partition_by[0]).cast("string")).isin([f"{write}/{part}" for part, write in held.items()])
        return rows.where(current).select(*self.schema.fieldNames())

    def inner_values(self, spark: SparkSession, part: str) -> set[str]:
        """Values of the second partition column in a ``part`` that was written alone, from the names of its folders."""
        write = self.parts(spark).get(part)
        files, path = self._files(spark, f"data/write={write}/*/{self.partition_by[1]}=*")
        return {status.getPath().getName().partition("=")[2] for status in (files.globStatus(path) or [])} if write else set()

    def _files(self, spark: SparkSession, name: str):
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path

    def _numbers(self, spark: SparkSession) -> list[int]:
        files, path = self._files(spark, "versions")
        names = [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []
        return [int(name[:-5]) for name in names if name.endswith(".json")]
