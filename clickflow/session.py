"""Spark session settings and shared scratch locations.

Jobs never pick a machine-local folder for intermediate or side output: everything they write
that is not an explicit output path goes below the cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings that matter for the jobs in this package: adaptive execution (coalesces small
#: shuffles, splits skewed sort-merge joins), UTC session time and Arrow for pandas UDFs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "clickflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or return a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raises if the session has none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set: jobs keep stream checkpoints, keyed stores and "
            "lineage cuts under that shared folder")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register the session's checkpoint folder with the SparkContext so ``checkpoint()`` works."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/clickflow/{purpose}/{uuid.uuid4().hex}"


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors that do not have it installed.

    Jobs that run Python on executors (the Unicode normalisers, the Misra-Gries summaries,
    the ban state, the file containers) import ``clickflow`` there. On a cluster, install the
    package on the executors or pass it with ``--py-files``; this helper does the latter from
    a running session by zipping the package and registering it with ``addPyFile``, once per
    SparkContext.
    """
    import os
    import tempfile
    import zipfile

    context = spark.sparkContext
    if id(context) in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="clickflow-code-"), "clickflow.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    context.addPyFile(archive)
    _SHIPPED.add(id(context))
