"""Keyed stores that stream jobs publish into, kept as per-micro-batch Parquet logs.

A micro-batch ``N`` overwrites its own folder ``batch_id=N``, so a retried or replayed batch
replaces what it wrote before instead of adding to it. Readers fold the log:

* upsert stores keep the value of the latest batch per key (``max_by``),
* increment stores sum the per-batch counts,
* set stores take the distinct members,
* first stores keep the smallest values per key, compared in their order.

:func:`compact` folds the log up to a batch into one snapshot; readers then start from the
newest snapshot and add only later batches. A store belongs to one stream checkpoint, since
batch ids start again at 0 for a new checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

UPSERT, INCREMENT, SET, FIRST = "upsert", "increment", "set", "first"
#: Micro-batches after which the stream jobs fold their stores into a snapshot.
COMPACT_EVERY = 20


@dataclass(frozen=True)
class KeyedStore:
    """A log-structured keyed table at ``root``.

    ``keys`` identify a row, ``values`` are folded by ``kind`` (``upsert``, ``increment``, ``first`` or
    ``set``; a set store has keys only). With ``partition_by`` (for example the day), each
    batch folder is partitioned by those key columns, so readers that filter on them only
    open the matching folders.
    """

    root: str
    schema: T.StructType
    keys: tuple[str, ...]
    values: tuple[str, ...]
    kind: str
    partition_by: tuple[str, ...] = ()

    @property
    def batches(self) -> str:
        return f"{self.root}/batches"

    @property
    def snapshots(self) -> str:
        return f"{self.root}/snapshots"

    def initialise(self, spark: SparkSession) -> None:
        """Create the log with an empty batch ``-1`` so readers work before any data."""
        if not path_exists(spark, self.batches):
            self.write_batch(spark.createDataFrame([], self.schema), -1)

    def maybe_compact(self, spark: SparkSession, batch_id: int, every: int | None) -> None:
        """Fold the log into a snapshot once ``every`` batches came after the last one (never when ``None``)."""
        upto = self._latest_snapshot(spark, batch_id + 1)
        if every and batch_id - (0 if upto is None else upto) >= every:
            compact(spark, self, batch_id)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Replace micro-batch ``batch_id``'s rows (idempotent for retries)."""
        writer = df.select(*self.schema.fieldNames()).write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(f"{self.batches}/batch_id={batch_id}")

    def log(self, spark: SparkSession, after: int | None = None, before: int | None = None) -> DataFrame:
        """Rows of all batches, or of those between ``after`` and ``before``, with their ``batch_id``.

        Only the folders of these batches are listed and opened, however long the log is.
        """
        schema = T.StructType([*self.schema.fields, T.StructField("batch_id", T.LongType())])
        ids = [b for b in _numbered(spark, self.batches, "batch_id=")
               if (after is None or b > after) and (before is None or b < before)]
        if not ids:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).option("basePath", self.batches).parquet(*[f"{self.batches}/batch_id={b}" for b in ids])

    def _rows(self, spark: SparkSession, before_batch: int | None) -> DataFrame:
        """The newest snapshot and the batches after it."""
        upto = self._latest_snapshot(spark, before_batch)
        rows = self.log(spark, upto, before_batch)
        return rows if upto is None else rows.unionByName(self._snapshot(spark, upto))

    def folded(self, rows: DataFrame) -> DataFrame:
        """One row per key from the rows of several batches."""
        if self.kind == SET:
            return rows.select(*self.keys).distinct()
        if self.kind == INCREMENT:
            return rows.groupBy(*self.keys).agg(*[F.sum(v).alias(v) for v in self.values])
        if self.kind == FIRST:
            return rows.groupBy(*self.keys).agg(F.min(F.struct(*self.values)).alias("_first")).select(*self.keys, "_first.*")
        return rows.groupBy(*self.keys).agg(
            *[F.max_by(v, "batch_id").alias(v) for v in self.values])

    def read(self, spark: SparkSession, before_batch: int | None = None,
             keys_like: DataFrame | None = None, where: Column | None = None) -> DataFrame:
        """Current content, optionally as of before ``before_batch``, restricted to the keys of
        ``keys_like`` and to rows matching ``where``.

        A ``where`` on the ``partition_by`` columns is a partition filter: only the matching
        folders are opened.
        """
        rows = self._rows(spark, before_batch)
        if where is not None:
            rows = rows.where(where)
        if keys_like is not None:
            rows = rows.join(keys_like.select(*self.keys).distinct(), list(self.keys), "left_semi")
        return self.folded(rows)

    def read_with(self, spark: SparkSession, pending: DataFrame, batch_id: int,
                  keys_like: DataFrame | None = None, where: Column | None = None) -> DataFrame:
        """Content as of ``batch_id`` when ``pending`` holds that batch's rows.

        Folds the earlier batches with the in-memory rows of the current one, so a batch never
        reads back what it has just written; on a fresh store (batch 0, no snapshot) no files
        are read at all.
        """
        rows = pending.select(*self.schema.fieldNames()).withColumn("batch_id", F.lit(batch_id).cast("long"))
        if where is not None:
            rows = rows.where(where)
        if batch_id > 0:
            earlier = self._rows(spark, batch_id)
            if where is not None:
                earlier = earlier.where(where)
            rows = earlier.unionByName(rows)
        if keys_like is not None:
            rows = rows.join(keys_like.select(*self.keys).distinct(), list(self.keys), "left_semi")
        return self.folded(rows)

    def _snapshot(self, spark: SparkSession, upto: int) -> DataFrame:
        return (spark.read.schema(self.schema).parquet(f"{self.snapshots}/upto={upto}")
                .select(*self.schema.fieldNames()).withColumn("batch_id", F.lit(upto).cast("long")))

    def _latest_snapshot(self, spark: SparkSession, before_batch: int | None) -> int | None:
        for upto in sorted(_numbered(spark, self.snapshots, "upto="), reverse=True):
            if (before_batch is None or upto < before_batch) and path_exists(spark, f"{self.snapshots}/upto={upto}/_SUCCESS"):
                return upto
        return None


def _numbered(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Numbers of the subfolders of ``folder`` named ``<prefix><number>``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
    return [int(name[len(prefix):]) for name in names if name.startswith(prefix)]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop) file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder ``path`` on its (Hadoop) file system unless it exists."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hadoop_path)


def compact(spark: SparkSession, store: KeyedStore, upto_batch: int) -> str:
    """Fold batches up to ``upto_batch`` into snapshot ``upto=<upto_batch>``; returns its path.

    Older batch folders stay in place (readers skip them once a snapshot covers them), so
    compaction never deletes data and can run while the stream keeps writing new batches.
    """
    folded = store.read(spark, before_batch=upto_batch + 1)
    path = f"{store.snapshots}/upto={upto_batch}"
    writer = folded.select(*store.schema.fieldNames()).write.mode("overwrite")
    if store.partition_by:
        writer = writer.partitionBy(*store.partition_by)
    writer.parquet(path)
    return path


def counts_store(root: str, keys: Sequence[tuple[str, T.DataType]], value: str, kind: str,
                 partition_by: Sequence[str] = ()) -> KeyedStore:
    """A store of one ``bigint`` count per key."""
    fields = [T.StructField(k, t) for k, t in keys] + [T.StructField(value, T.LongType())]
    return KeyedStore(root, T.StructType(fields), tuple(k for k, _ in keys), (value,), kind,
                      tuple(partition_by))


def set_store(root: str, key: str, key_type: T.DataType = T.StringType()) -> KeyedStore:
    """A store of distinct members."""
    return KeyedStore(root, T.StructType([T.StructField(key, key_type)]), (key,), (), SET)
