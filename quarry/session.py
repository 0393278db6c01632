"""Session settings and shared-storage helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings every job in this package is written for: adaptive execution re-plans joins and
#: coalesces or splits shuffle partitions at run time, and skewed join partitions are split.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "quarry",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings and the web UI off."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ship_code_by_value() -> None:
    """Send this package's functions to Python workers by value rather than by module name.

    Tasks that run Python (``mapInPandas``) then work on executors where the package is not
    installed or not on the path, without a separate ``--py-files`` upload.
    """
    import quarry
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(quarry)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs cut long lineages by writing there, so a lost executor never forces a recompute from
    the raw input. The folder must be set by the cluster (or by a test); a job never invents a
    machine-local one.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name for one run's output files.

    It lies under the shared checkpoint folder, or, where the cluster names none, under the
    warehouse folder the cluster uses for tables.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        base = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_quarry_scratch"
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex}"
