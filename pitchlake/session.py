"""Session settings and the shared folder that jobs write intermediate tables to.

Jobs that cut lineage or stage a rewrite write Parquet under the folder the
cluster names in ``spark.checkpoint.dir``; on a cluster it must be a shared
filesystem (HDFS, S3, ...), so an executor lost mid-job only costs a retry of
its tasks, never the inputs of a later stage.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests, a laptop),
    a fresh folder is created and registered; on a cluster an absent setting is
    an error, because a machine-local folder would not survive a lost executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    master = ""
    try:
        root = root or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        master = spark.sparkContext.master
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) rely on the setting alone.
        pass
    if root:
        return root.rstrip("/")
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running jobs"
        )
    root = tempfile.mkdtemp(prefix="pitchlake-")
    log.warning("spark.checkpoint.dir unset in local mode; using %s", root)
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


class RunFolder:
    """A fresh folder for the tables one job run writes.

    Each run gets its own folder, so reruns never read what an earlier run left
    half-written, and nothing has to be deleted before a run starts.
    """

    def __init__(self, spark: SparkSession, job: str, root: str | None = None):
        base = root.rstrip("/") if root else checkpoint_root(spark) + "/pitchlake-runs"
        self.root = f"{base}/{job}-{uuid.uuid4().hex[:12]}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"


def remove_staging(spark: SparkSession, folder: RunFolder) -> None:
    """Delete a staging folder this process created with :class:`RunFolder`, once it is consumed.

    Only folders made by this run are removed, never a path that came from an
    argument or a setting. Where the session gives no filesystem access
    (Spark Connect) the folder is left for the checkpoint folder's own cleanup.
    """
    try:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
    except Exception:
        return
    path = jvm.org.apache.hadoop.fs.Path(folder.root)
    path.getFileSystem(conf).delete(path, True)
