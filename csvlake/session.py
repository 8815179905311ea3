"""Session helpers: where jobs keep intermediate tables and outputs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from typing import TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach, so
    intermediate tables, checkpoints and job outputs go there. Only a local
    session without it gets a fresh local folder; a cluster session without it
    is an error, since a folder on one machine is not shared.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        d = tempfile.mkdtemp(prefix="csvlake-")
        spark.sparkContext.setCheckpointDir(d)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under :func:`work_dir` for one run of a job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system that Spark can reach."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def local_session(app: str = "csvlake", cores: int | str = "*") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.shuffle.partitions", "8")
        .getOrCreate()
    )


def run_jobs(calls: list[Callable[[], T]], max_parallel: int = 4) -> list[T]:
    """Run independent Spark actions from driver threads; results in call order.

    Writes to separate outputs (one per dataset) are separate Spark jobs. Run
    one after another, a dataset whose write needs few tasks leaves the rest
    of the cluster idle; submitted together, the scheduler fills free slots
    with the other datasets' tasks. The first failure is raised after every
    call has finished.
    """
    if len(calls) <= 1 or max_parallel <= 1:
        return [c() for c in calls]
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(calls))) as pool:
        futures = [pool.submit(c) for c in calls]
        wait(futures)
    return [f.result() for f in futures]
