"""Raw landing files as lines, and small file-system helpers.

Landing files are JSON Lines of one source under
``<landing_dir>/<source>/dt=<day>/<file>``. Each file is read whole (one
row per file, ``wholetext``), then split into numbered lines, so every line
keeps its file and 1-based line number for the quarantine. Delivered files are
small (tens to hundreds of lines); a file must fit in one task's memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import schemas

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def bare_path(path: str) -> str:
    """``path`` without its file system's name and trailing slashes."""
    return re.sub(_SCHEME, "", path).rstrip("/")


def lines_of_files(files: DataFrame, landing_dir: str) -> DataFrame:
    """Split whole-file rows (``value`` plus ``_metadata``) into raw landing records.

    Columns: ``source`` (the known source named by a folder of the path),
    ``file_path`` relative to ``landing_dir``, ``line_no``, ``arrived_at``
    (the file's modification time) and ``body``. One trailing newline ends
    the last line rather than starting an empty one.
    """
    root = bare_path(landing_dir)
    full = F.regexp_replace(F.col("_metadata.file_path"), _SCHEME, "")
    relative = F.when(full.startswith(root + "/"), full.substr(F.lit(len(root) + 2), F.length(full))).otherwise(full)
    sources = "|".join(schemas.LANDING_SCHEMAS)
    text = F.regexp_replace(F.col("value"), r"\n$", "")
    staged = files.select(
        relative.alias("file_path"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.when(F.col("value") == "", F.array().cast("array<string>")).otherwise(F.split(text, "\n", -1)).alias("lines"),
    )
    exploded = staged.select("file_path", "arrived_at", F.posexplode("lines").alias("pos", "body"))
    return exploded.select(
        F.regexp_extract("file_path", f"(^|/)({sources})/", 2).alias("source"),
        "file_path",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        "arrived_at",
        "body",
    )


def read_landing_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """All landing files under ``landing_dir`` as raw records (a batch read)."""
    files = spark.read.format("text").option("wholetext", "true").option("recursiveFileLookup", "true").load(landing_dir)
    return lines_of_files(files.select("value", "_metadata"), landing_dir)


def stream_landing_files(
    spark: SparkSession,
    landing_dir: str,
    max_files_per_trigger: int | None = None,
    sources: Iterable[str] = tuple(schemas.LANDING_SCHEMAS),
) -> DataFrame:
    """New landing files of ``sources`` under ``landing_dir`` as a stream of raw records.

    Only the folders ``<landing_dir>/<source>`` are listed and read; one that
    does not exist yet may appear later.
    Files are taken in modification-time order. Late files are never aged
    out (``maxFileAge`` is effectively unbounded), so a file delivered weeks
    after its window is still processed when it appears.
    """
    reader = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", "36500d")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(f"{landing_dir.rstrip('/')}/{{{','.join(sources)}}}")
    return lines_of_files(files.select("value", "_metadata"), landing_dir)


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, in whatever file system it names."""
    fs, p = _file_system(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(p) or []]


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _file_system(spark, path)
    return fs.exists(p)


def replace_file(spark: SparkSession, new: str | None, old: str) -> None:
    """Put the file ``new`` in the place of ``old`` in one step, or an empty one if it is None.

    Both are given as URIs.
    """
    jvm = spark.sparkContext._jvm
    fs, _ = _file_system(spark, old)
    target = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(old))
    if new is None:
        fs.create(target, True).close()
        return
    overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(jvm.org.apache.hadoop.fs.Path(new), target, overwrite)
