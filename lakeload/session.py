"""Session-level helpers: the shared work folder and scoped settings."""

from __future__ import annotations

import contextlib
import re
import uuid

from pyspark.sql import SparkSession

from lakeload.sources import fs


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables and checkpoints.

    This is ``spark.checkpoint.dir``. A session without that setting gets a
    folder beside its warehouse tables, the other place that the driver and
    all executors share. If that is a local folder and executors run on other
    machines, the setting is needed, and this raises an error.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        d = fs.join(spark.conf.get("spark.sql.warehouse.dir"), "_work")
        if fs.qualify(spark, d).startswith("file:") and not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors reach")
        spark.sparkContext.setCheckpointDir(d)
    return d


def work_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under :func:`shared_dir`."""
    return fs.join(shared_dir(spark), f"lakeload-{label}-{uuid.uuid4().hex[:12]}")


@contextlib.contextmanager
def scoped_conf(spark: SparkSession, settings: dict[str, str]):
    """Set SQL settings for the duration of a block, then restore them."""
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
