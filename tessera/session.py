"""Session helpers: building a local session and finding the shared work folder.

Jobs that persist state (fitted models, streaming checkpoints, quarantine tables,
written reports) keep it under the folder the cluster names in
``spark.checkpoint.dir``.  That folder must be shared storage (HDFS, object store,
NFS) on a real cluster; a machine-local folder is only created when the session
runs in local mode and nothing was configured.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def build_session(app: str = "tessera", cores: int | str = "*", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local session tuned for small tables: AQE on, UTC, Arrow, no UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for persisted state, read from ``spark.checkpoint.dir``.

    When the setting is absent and the session is local, a fresh folder is made
    once per session and registered as the checkpoint folder.  On a cluster an
    absent setting is an error: executors would not share a local folder.
    """
    conf = spark.sparkContext.getConf()
    configured = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    app_id = spark.sparkContext.applicationId
    if app_id in _LOCAL_FALLBACK:
        return _LOCAL_FALLBACK[app_id]
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # Set programmatically: setCheckpointDir adds a per-application sub-folder.
        return current.rstrip("/").rsplit("/", 1)[0]
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    path = tempfile.mkdtemp(prefix="tessera-work-")
    spark.sparkContext.setCheckpointDir(os.path.join(path, "checkpoints"))
    _LOCAL_FALLBACK[app_id] = path
    return path


def state_path(spark: SparkSession, kind: str, *parts: str, per_run: bool = True) -> str:
    """A sub-folder of the work folder, keyed by a digest of ``parts``.

    With ``per_run`` (the default) the digest also covers the application id,
    so a job only ever replaces output made earlier in the same application
    (a model trained by one job is found by a later job of the same run).
    Streams pass ``per_run=False`` so a restarted application resumes from the
    same checkpoint.
    """
    keys = list(parts) + ([spark.sparkContext.applicationId] if per_run else [])
    digest = hashlib.sha1("\x1f".join(keys).encode("utf-8")).hexdigest()[:16]
    return f"{work_dir(spark)}/{kind}/{digest}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on whatever file system it names (via Hadoop)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder so that retries restart from it."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
