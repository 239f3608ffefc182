"""Session defaults and the shared work folder.

Jobs that write intermediate tables or streaming checkpoints put them under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``).  Only a local session without that setting gets a
fresh private folder, so tests and laptops work without configuration.
"""

from __future__ import annotations

import gc
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Remove checkpoint files of results that are no longer referenced (see ``durable``).
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Model fits run one Python worker per core; one BLAS thread each avoids oversubscribing cores.
    "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
    "spark.executorEnv.OMP_NUM_THREADS": "1",
    "spark.executorEnv.MKL_NUM_THREADS": "1",
    "spark.ui.enabled": "false",
}


def get_session(app_name: str = "airseries", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Return the active session, or build one with the package defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or a folder set with ``setCheckpointDir``).  When neither is set
    and the session is local, a new private folder is made and registered; on a cluster an unset
    folder is an error, because executors cannot share a machine-local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="airseries-"))
    return sc.getCheckpointDir()


def durable(df: DataFrame) -> DataFrame:
    """Compute ``df`` now and keep it in the shared checkpoint folder, cutting its lineage.

    Used after expensive stages (model fits): if executors are lost later, Spark reads the saved
    result back instead of recomputing every fit upstream.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def release_unused(spark: SparkSession) -> None:
    """Let Spark delete the shuffle and checkpoint files of results that nothing refers to any more.

    Spark does so when its driver collects garbage, which may be long after.  Jobs of many rounds call this
    between rounds, so that their disk use doesn't add up.
    """
    gc.collect()
    spark._jvm.System.gc()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str, partition: str | None = None) -> str:
    """Write ``df`` as a new Parquet table under the checkpoint root, by ``partition`` if given; returns its folder."""
    path = new_work_dir(df.sparkSession, purpose)
    writer = df.write.partitionBy(partition) if partition else df.write
    writer.parquet(path)
    return path


_SHIPPED: set[str] = set()


def ensure_on_executors(spark: SparkSession) -> None:
    """Make the package importable by Python workers of a local session.

    Operators that run Python on executors (``applyInPandas``) pickle functions of this package by
    reference.  Installed copies (site-packages) need nothing; when the package is imported from a
    source tree in a local session, it is zipped into the session's work folder once and added with
    ``addPyFile``.  Clusters are expected to have the package installed on every executor.
    """
    import os
    import zipfile

    import airseries

    pkg_dir = os.path.dirname(os.path.abspath(airseries.__file__))
    if "site-packages" in pkg_dir or not _is_local(spark):
        return
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:") :]
    os.makedirs(root, exist_ok=True)
    target = os.path.join(root, f"airseries-{uuid.uuid4().hex[:8]}.zip")
    base = os.path.dirname(pkg_dir)
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(dirpath, f)
                    zf.write(full, os.path.relpath(full, base))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
