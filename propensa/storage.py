"""Where jobs write: published tables and lineage cuts in the cluster's shared folder.

The shared folder is the one the cluster names in ``spark.checkpoint.dir`` (or the context's
checkpoint directory). Published outputs live at stable paths under it, each run as a new version; intermediate tables that cut a long lineage get a fresh path per call, so concurrent jobs
never overwrite each other's inputs.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

APP_FOLDER = "propensa"

#: Folders of intermediate tables made within the innermost `scratch_tables`.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    A cluster must name one. Only a local-mode session without the setting gets a fresh folder
    of its own, since there the driver's disk is every executor's disk.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                "no shared folder: set spark.checkpoint.dir to a location every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="propensa-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def output_path(spark: SparkSession, *parts: str, scope: str | Mapping | None = None) -> str:
    """Stable location of a published output; ``scope`` (the source folder or locations) keeps the
    outputs of different datasets apart."""
    folder = [shared_dir(spark), APP_FOLDER, "outputs"]
    if scope is not None:
        folder.append(hashlib.md5(str(scope).rstrip("/").encode("utf-8")).hexdigest()[:16])
    return "/".join([*folder, *parts])


def scratch_path(spark: SparkSession, name: str) -> str:
    """Fresh location for an intermediate table."""
    folder = "/".join([shared_dir(spark), APP_FOLDER, "scratch", uuid.uuid4().hex])
    if _made.get() is not None:
        _made.get().append(folder)
    return f"{folder}/{name}"


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """Removes the intermediate tables made within it, at its end or on an error.

    For jobs that write out or collect their results before that end; a DataFrame that still reads
    such a table fails afterwards. A thread started inside takes part if it runs in a copy of the context.
    """
    made: list[str] = []
    outer = _made.set(made)
    try:
        yield
    finally:
        _made.reset(outer)
        for folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def publish_with(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new version of the output at ``path``, then make it the current one.

    Earlier versions stay as they are, so results that still read them keep working, and a write
    that stops halfway changes nothing for readers. Returns the new version's folder.
    """
    version = f"{path}/versions/{uuid.uuid4().hex}"
    write(version)
    made = spark.createDataFrame([(version,)], "version string").withColumn("made_at", F.current_timestamp())
    made.coalesce(1).write.mode("append").parquet(f"{path}/current")
    return version


def current_version(spark: SparkSession, path: str) -> str:
    """Folder of the latest complete version of the output at ``path``."""
    return spark.read.parquet(f"{path}/current").orderBy(F.col("made_at").desc()).first()["version"]


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new version of the Parquet output at ``path``, and read it back."""
    return df.sparkSession.read.parquet(publish_with(df.sparkSession, path, lambda version: write_table(df, version)))


def cut_lineage(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` as a Parquet table in the shared folder and continue from it.

    Later passes read only the columns they need and never recompute the upstream plan, and the
    table survives the loss of any executor.
    """
    path = scratch_path(df.sparkSession, name)
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write at ``path`` committed (its ``_SUCCESS`` marker exists)."""
    try:
        spark.read.text(path + "/_SUCCESS").schema
        return True
    except AnalysisException:
        return False
