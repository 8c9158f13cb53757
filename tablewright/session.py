"""Session helpers: a tuned local session for tests and scripts, and the shared
folders (checkpoints, job output) that jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.tablewright.warehouse"


def build_session(master: str = "local[*]", app: str = "tablewright",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect: adaptive execution on (so
    small join sides are broadcast only after their runtime size is measured,
    skewed partitions are split and small shuffle partitions coalesced), UTC
    session time, checkpoint files removed once their DataFrames are garbage
    collected, no UI."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage; it is an error to leave
    it unset there.  A local session without the setting gets a fresh private
    folder, which is only valid because all its tasks run on this machine."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        configured = tempfile.mkdtemp(prefix="tablewright-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def written_after(spark: SparkSession, path: str, inputs: list[str]) -> bool:
    """Whether the job output at ``path`` is complete and younger than every input."""
    marker = path + "/_SUCCESS"
    if not path_exists(spark, marker):
        return False
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    times = []
    for p in (marker, *inputs):
        hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p)
        times.append(hadoop_path.getFileSystem(conf).getFileStatus(hadoop_path).getModificationTime())
    return times[0] > max(times[1:])


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible files in a folder; none if there is no such folder."""
    if not path_exists(spark, path):
        return []
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(hadoop_path) if s.getPath().getName()[0] not in "._"]


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in this run."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for the tables jobs write: ``spark.tablewright.warehouse`` when set,
    else a folder beside the checkpoints (also shared storage on a cluster)."""
    try:
        root = spark.conf.get(WAREHOUSE_CONF)
    except Exception:
        root = None
    if not root:
        root = checkpoint_dir(spark).rstrip("/") + "-warehouse"
        spark.conf.set(WAREHOUSE_CONF, root)
    return root


def job_dir(spark: SparkSession, job: str, fresh: bool = False) -> str:
    """Output folder of one job.  ``fresh`` gives a new folder per run (for
    streaming checkpoints that must not see an earlier run's state)."""
    base = warehouse_dir(spark).rstrip("/") + "/" + job
    if fresh:
        base = base + "/run-" + uuid.uuid4().hex[:12]
    return base
