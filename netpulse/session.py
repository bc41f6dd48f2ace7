"""Session settings and the shared folder for written intermediate tables.

Jobs that must write (processed datasets, model tables, stream sinks and
checkpoints) write below the folder the cluster names in
``spark.checkpoint.dir``. Each run takes a new sub-folder, so nothing has to
be removed and a rerun never reads a half-written table. Only a local-mode
session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's checkpoint folder; in local mode a temporary one if unset."""
    conf = spark.sparkContext.getConf()
    path = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    key = spark.sparkContext.applicationId
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="netpulse-")
        spark.sparkContext.setCheckpointDir(os.path.join(_LOCAL_FALLBACK[key], "checkpoints"))
    return _LOCAL_FALLBACK[key]


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, below :func:`shared_dir`."""
    return os.path.join(shared_dir(spark), "netpulse", f"{name}-{uuid.uuid4().hex[:12]}")


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "netpulse") -> SparkSession:
    """A session with the settings the library is tuned for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions
    at run time; the UI stays off.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.executorEnv.OPENBLAS_NUM_THREADS", "1")
        .config("spark.executorEnv.OMP_NUM_THREADS", "1")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the shared checkpoint folder and return the copy.

    Used where one intermediate result feeds many later steps (report
    sections, model jobs): each step then reads the stored rows instead of
    recomputing the plan, and a lost executor costs a re-read, not a
    recomputation from the raw tables.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(shared_dir(spark), "checkpoints"))
    return df.checkpoint(eager=True)


def stored_copy(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    For wide tables that feed many steps: each step reads only its columns.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers.

    Steps that run Python on executors (XML parsing, the stream state
    function, model training and inference) need the package there. It is
    zipped once per application and added with ``addPyFile``, the same
    mechanism as ``--py-files``.
    """
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package)
    target = os.path.join(tempfile.mkdtemp(prefix="netpulse-package-"), "netpulse.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    z.write(path, os.path.relpath(path, root))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
