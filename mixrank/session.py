"""Spark session helpers."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "mixrank",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Session with the settings the jobs expect: UTC, ANSI, AQE, Arrow, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Jobs read naive timestamps as UTC, and JSON objects that repeat a key by its last value."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir.

    When the setting is absent, a local session gets a fresh folder under the
    system's temporary directory; on a cluster that is an error, since executors
    would not see each other's files.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if not d and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not d:
        d = tempfile.mkdtemp(prefix="mixrank-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return sc.getCheckpointDir() or d


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path under the checkpoint folder for intermediate tables."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{os.getpid()}-{next(_counter)}"


def _count():
    i = 0
    while True:
        i += 1
        yield i


_counter = _count()


_shipped: set[str] = set()


def ship_code(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    The kernels that run inside tasks live in this package; a zip of it is
    added with addPyFile so executors started from any directory import it.
    """
    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    import zipfile

    pkg = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="mixrank-code-"), "mixrank.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    spark.sparkContext.addPyFile(out)
    _shipped.add(app)


_tracked: dict[str, list] = {}


def cache(df, group: str):
    """Persist a frame that several actions of one job read, and remember it
    so the next job (or the next micro-batch) can release it."""
    from pyspark.storagelevel import StorageLevel

    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    _tracked.setdefault(group, []).append(out)
    return out


def release(*groups: str) -> None:
    """Unpersist the frames cached under the given groups. Frames still in
    use are recomputed from their lineage if read again."""
    for g in groups:
        for df in _tracked.pop(g, []):
            df.unpersist()
