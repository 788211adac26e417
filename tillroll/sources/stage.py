"""Saved stage tables with an all-or-nothing reuse rule.

A stage table lives under a base folder as a series of versions, each written
to a new folder.  Spark's output committer writes ``_SUCCESS`` only when the
whole job has committed, so a version without it is the partial output of an
interrupted build and is never read.  Nothing is overwritten or deleted: a
rebuild adds a newer version, and readers take the newest complete one.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VERSION_PREFIX = "v-"
SUCCESS_MARKER = "_SUCCESS"


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _jvm_path(spark, path)
    return fs.exists(p)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    p, fs = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def complete_dirs(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the completely written folders in ``path`` that begin with ``prefix``, sorted."""
    pattern, fs = _jvm_path(spark, posixpath.join(path, f"{prefix}*", SUCCESS_MARKER))
    return sorted(s.getPath().getParent().getName() for s in fs.globStatus(pattern) or [])


def remove_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder with all its files; only for folders that the caller itself has made."""
    p, fs = _jvm_path(spark, path)
    fs.delete(p, True)


def new_version_path(base: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return posixpath.join(base, f"{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}")


def _source_marker(path: str, source: str) -> str:
    return posixpath.join(path, f"_FROM-{posixpath.basename(source)}")


def latest_complete_version(spark: SparkSession, base: str, source: str | None = None) -> str | None:
    """The newest version folder under ``base`` that has a commit marker.

    With ``source``, only versions that were made from that version of another
    table count.
    """
    for name in sorted((n for n in list_dirs(spark, base) if n.startswith(VERSION_PREFIX)),
                       reverse=True):
        candidate = posixpath.join(base, name)
        if (path_exists(spark, posixpath.join(candidate, SUCCESS_MARKER))
                and (source is None or path_exists(spark, _source_marker(candidate, source)))):
            return candidate
    return None


def save_version(df: DataFrame, base: str, fmt: str = "parquet",
                 writer: Callable[[DataFrame, str], None] | None = None,
                 source: str | None = None) -> str:
    """Write ``df`` as a new version under ``base``, made from ``source``; returns its folder."""
    path = new_version_path(base)
    if writer is not None:
        writer(df, path)
    else:
        df.write.mode("errorifexists").format(fmt).save(path)
    if source is not None:
        marker, fs = _jvm_path(df.sparkSession, _source_marker(path, source))
        fs.create(marker, False).close()
    return path


def read_latest(spark: SparkSession, base: str, schema: T.StructType | None = None,
                fmt: str = "parquet") -> DataFrame | None:
    """The newest complete version of a stage table, or None if there is none."""
    path = latest_complete_version(spark, base)
    if path is None:
        return None
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def load_or_build(spark: SparkSession, base: str, build: Callable[[], DataFrame],
                  refresh: bool = False, schema: T.StructType | None = None) -> DataFrame:
    """Reuse the newest complete version of the table at ``base``; when there
    is none, or ``refresh`` is set, build it, save it as a new version and
    read the saved copy back (which also cuts the build's lineage)."""
    if not refresh:
        found = read_latest(spark, base, schema)
        if found is not None:
            return found
    path = save_version(build(), base)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def require_tables(spark: SparkSession, stage_dir: str, names: list[str],
                   source: str | None = None) -> dict[str, str]:
    """Newest complete version of each named stage table, made from ``source``
    if that is given; raises naming every missing one."""
    found, missing = {}, []
    for name in names:
        path = latest_complete_version(spark, posixpath.join(stage_dir, name), source)
        if path is None:
            missing.append(name)
        else:
            found[name] = path
    if missing:
        raise FileNotFoundError(
            f"missing input table(s) {', '.join(missing)} under {stage_dir}; "
            "run the earlier stage first")
    return found
