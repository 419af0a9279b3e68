"""Session helpers: building a session, shared checkpoint folders, partitioning hints."""

from __future__ import annotations

import os
import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
_LOCAL_ROOTS: dict[str, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "litscope",
                  driver_memory: str | None = None) -> SparkSession:
    """A session with the settings the library expects: AQE on, UTC clock, no web UI."""
    builder = SparkSession.builder
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    return (
        builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster names a shared (distributed) folder there; it is read from the
    session.  Only a local session without the setting gets a private folder,
    remembered per application so that later calls agree; a cluster session
    without it is an error, since executors on other machines could not read a
    driver-local folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        app = spark.sparkContext.applicationId
        root = _LOCAL_ROOTS.get(app) or _LOCAL_ROOTS.setdefault(app, tempfile.mkdtemp(prefix="litscope-ckpt-"))
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root, unique per call."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Cut lineage by writing ``df`` as a Parquet table in the shared checkpoint folder.

    Used where one result feeds several later actions (iterative fits,
    several reports) so that the upstream plan runs once, and a lost executor
    re-reads the written files instead of recomputing the whole lineage.
    Unlike ``DataFrame.checkpoint`` the plan is computed once (no separate
    count pass), and reads are columnar.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    table = spark.read.parquet(path)
    _MATERIALIZED[table] = path
    return table


_MATERIALIZED: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def release(table: DataFrame) -> None:
    """Delete the files behind a result of ``materialize`` once nothing reads them any more.

    Only folders that ``materialize`` made in this process are ever deleted;
    for any other DataFrame nothing happens.
    """
    path = _MATERIALIZED.pop(table, None)
    if path is not None:
        context = table.sparkSession.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin repartition only when the scan gives too few partitions.

    A small table stored as one row group lands in one task; heavy per-row
    text work then runs on one core.  Large inputs already arrive in many
    splits and are left alone, so no extra shuffle is added at scale.
    """
    spark = df.sparkSession
    try:
        target = min_partitions or spark.sparkContext.defaultParallelism
        parts = df.rdd.getNumPartitions()
    except Exception:
        return df
    if parts < target:
        return df.repartition(target)
    return df


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Functions run by ``mapInPandas`` / ``applyInPandas`` refer to library
    code, so the package is zipped on the driver and added with
    ``addPyFile``, which copies it to every executor.
    """
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="litscope-py-"), "litscope.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)


GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def allow_group_limit(spark: SparkSession, limit: int) -> None:
    """Let the optimizer plan ``row_number() <= limit`` as a window group limit.

    Spark only inserts the per-task partial limit (which keeps a hot group
    from reaching one task whole) for limits below this threshold.
    """
    current = int(spark.conf.get(GROUP_LIMIT_CONF, "1000"))
    if current <= limit:
        spark.conf.set(GROUP_LIMIT_CONF, str(limit + 1))


_STAGES: dict[tuple, str] = {}


def _fingerprint(spark: SparkSession, paths: list[str]) -> tuple:
    """(path, bytes, files, latest modification) of each input, via the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        fs = hp.getFileSystem(conf)
        if not fs.exists(hp):
            out.append((p, -1, -1, -1))
            continue
        summary = fs.getContentSummary(hp)
        out.append((p, summary.getLength(), summary.getFileCount(), fs.getFileStatus(hp).getModificationTime()))
    return tuple(out)


def reuse_stage(spark: SparkSession, name: str, inputs: list[str], params: tuple, build) -> DataFrame:
    """Materialise ``build()`` once per application and reuse it while its inputs are unchanged.

    Several jobs of one run start from the same expensive intermediate (the
    cleaned corpus, the labelled feature table, the k sweep).  The first job
    writes it to the checkpoint folder; later jobs with the same inputs (same
    sizes and modification times) and parameters read the written table.
    """
    key = (spark.sparkContext.applicationId, name, params, _fingerprint(spark, inputs))
    path = _STAGES.get(key)
    if path is not None:
        try:
            return spark.read.parquet(path)
        except Exception:
            _STAGES.pop(key, None)
    df = build()
    target = scratch_dir(spark, name)
    df.write.mode("overwrite").parquet(target)
    _STAGES[key] = target
    return spark.read.parquet(target)


_MODELS: dict[tuple, object] = {}


def reuse_model(spark: SparkSession, name: str, inputs: list[str], params: tuple, fit):
    """Fit once per application and reuse the fitted model while its inputs are unchanged."""
    key = (spark.sparkContext.applicationId, name, params, _fingerprint(spark, inputs))
    if key not in _MODELS:
        _MODELS[key] = fit()
    return _MODELS[key]
