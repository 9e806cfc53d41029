"""Session settings the jobs rely on.

The business clock is the session time zone: every "day" in this library is
``to_date`` of a timestamp in ``spark.sql.session.timeZone``.  Adaptive query
execution is left on so that shuffle partitions are coalesced and skewed
join partitions are split at run time.
"""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import SparkSession

BUSINESS_TIME_ZONE = "UTC"

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": BUSINESS_TIME_ZONE,
    "spark.ui.enabled": "false",
}


def use_business_clock(spark: SparkSession, zone: str = BUSINESS_TIME_ZONE) -> None:
    """Make day boundaries follow the business time zone."""
    if spark.conf.get("spark.sql.session.timeZone") != zone:
        spark.conf.set("spark.sql.session.timeZone", zone)


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "marketlens") -> SparkSession:
    """A local session for tests and single-machine runs.

    A cluster deployment passes the same settings through spark-submit;
    only the checkpoint folder differs (a shared file system there).
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a local one only if unset.

    On a cluster ``spark.checkpoint.dir`` names a shared folder and is used
    as given.  A local scratch folder is made only when nothing is set.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        spark.sparkContext.setCheckpointDir(current)
        return current
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    path = tempfile.mkdtemp(prefix="marketlens-ckpt-", dir=os.environ.get("TMPDIR", "/tmp"))
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint folder for one job's working data."""
    import uuid

    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (the programmatic ``--py-files``).

    Needed only by operators that run Python in tasks (pandas state and
    grouped pandas functions).  The package is zipped once per application
    into a fresh temporary folder.
    """
    import shutil

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="marketlens-pyfiles-")
    archive = shutil.make_archive(os.path.join(out_dir, "marketlens"), "zip", os.path.dirname(pkg_dir), "marketlens")
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
