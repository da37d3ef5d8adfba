"""Where the catalog jobs keep the tables they write.

Jobs write their output tables and stream progress to a workspace inside the
shared folder named by ``spark.checkpoint.dir``, where the next session finds them.
That folder must be visible to every executor, so nothing is ever written to
a machine-local temporary folder on a cluster.  Only a local-mode session
without a checkpoint directory gets a fresh temporary one, as in tests.
Spark's own checkpoints, and tables that only one session needs, go to the subfolder
that Spark adds for each session.

A table is *complete* once its ``_complete`` marker exists.  The marker is
written after the data, so a job stopped midway leaves an incomplete table
that the next run rebuilds, and a finished table is never rebuilt.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Callable, Iterable
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_MARKER = "_complete"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, set from ``spark.checkpoint.dir`` when needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfspark-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return sc.getCheckpointDir()


def workspace_path(spark: SparkSession, *parts: str) -> str:
    """A path in the workspace, which all sessions with the same ``spark.checkpoint.dir`` share."""
    beside_session = ensure_checkpoint_dir(spark).rstrip("/").rsplit("/", 1)[0]
    root = spark.conf.get("spark.checkpoint.dir", None) or beside_session
    return "/".join([root.rstrip("/"), "shelfspark", *parts])


def session_path(spark: SparkSession, *parts: str) -> str:
    """A shared path that no other session uses."""
    return "/".join([ensure_checkpoint_dir(spark).rstrip("/"), "shelfspark", *parts])


def fingerprint(values: Iterable[str]) -> str:
    """Short stable digest naming a table built from the given inputs."""
    digest = hashlib.sha256()
    for v in values:
        digest.update(v.encode("utf-8"))
        digest.update(b"\n")
    return digest.hexdigest()[:16]


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists; checked while the read is planned, no job runs."""
    try:
        spark.read.format("text").load(path)
        return True
    except AnalysisException:
        return False


def is_complete(spark: SparkSession, table: str) -> bool:
    return path_exists(spark, f"{table}/{_MARKER}")


def mark_complete(spark: SparkSession, table: str) -> None:
    spark.range(1).write.mode("overwrite").parquet(f"{table}/{_MARKER}")


def materialize(spark: SparkSession, table: str, build: Callable[[], DataFrame], schema: str | None = None) -> DataFrame:
    """Write ``build()`` to ``table`` once and return the written table.

    Later calls find the completion marker and read the table directly, so a
    table shared by many queries is computed one time.
    """
    data = f"{table}/data"
    if not is_complete(spark, table):
        build().write.mode("overwrite").parquet(data)
        mark_complete(spark, table)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(data)


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder of the workspace and read back from there.

    For intermediate results that several later steps read: a lost executor then costs
    a re-read and not a recomputation of everything before.
    """
    spark = df.sparkSession
    path = workspace_path(spark, "scratch", f"{label}-{uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def replace_folder(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Lets ``write`` fill a new version of the folder ``path``, which :func:`current_folder` then names.

    Two places take turns, so the version before stays readable until the new one is complete, and a
    stop midway leaves it in force.
    """
    number, _ = _versions(spark, path)[-1]
    place = f"{path}/{(number + 1) % 2}"
    write(place)
    spark.range(number + 1, number + 2).write.mode("overwrite").parquet(f"{place}/{_MARKER}")


def current_folder(spark: SparkSession, path: str) -> str | None:
    """Where the last complete version of the folder ``path`` lies; NULL before the first."""
    return _versions(spark, path)[-1][1]


def _versions(spark: SparkSession, path: str) -> list[tuple[int, str | None]]:
    places = [f"{path}/{i}" for i in range(2)]
    complete = [p for p in places if is_complete(spark, p)]
    return [(-1, None), *sorted((spark.read.parquet(f"{p}/{_MARKER}").first()[0], p) for p in complete)]
