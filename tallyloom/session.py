"""Session settings and the shared working folder.

The jobs need two session settings that Spark 4 keeps behind legacy flags:

* ``spark.sql.legacy.javaCharsets`` lets ``decode(bin, 'GBK')`` use the JVM's GBK codec.
* ``spark.sql.legacy.codingErrorAction`` makes ``decode`` replace malformed input with
  U+FFFD instead of failing the task. GBK has no code for U+FFFD, so its presence marks
  a part that is not valid GBK; the part is flagged instead of killing the whole job.

Plans run lazily, so the settings are applied when a plan is built and left set.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def ensure_codec_settings(spark: SparkSession) -> None:
    """Enable the GBK codec and replacement of malformed bytes for ``decode``."""
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    spark.conf.set("spark.sql.legacy.codingErrorAction", "true")


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or a checkpoint folder already set on
    the context). Only a local-mode session without one gets a fresh private folder, so
    that tests and single-machine runs work; a cluster without the setting is an error,
    since a machine-local folder is not visible to other executors.
    """
    context = spark.sparkContext
    configured = context.getCheckpointDir() or context.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    master = context.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; set it to a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="tallyloom-")
    context.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    path = os.path.join(shared_dir(spark), "tallyloom", purpose, uuid.uuid4().hex[:12])
    return path


def remove_run_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller got from ``run_dir`` and has finished with."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
