"""Write one file per row from executors: image payloads and sidecar documents.

Files are written by the tasks that hold the rows (``mapInPandas``), through
``pyarrow.fs``, so the folder may be local, HDFS or an object store.  Each
file is written to a temporary name in the target folder and then renamed,
so a retried task overwrites whole files and a reader never sees half a file.
Every task returns one report row per file, which the caller writes as a
table; that write is the action that runs the file writes.
"""

from __future__ import annotations

import errno
import hashlib
import uuid
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from galette.functions import paths

WRITE_REPORT = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("sha256", T.StringType()),
    T.StructField("written", T.BooleanType()),
])


# A name that the file system refuses (too long, characters it lacks) is reported, not fatal.
REFUSED_NAMES = {errno.ENAMETOOLONG, errno.EINVAL, errno.EILSEQ}


def qualified(spark: SparkSession, folder: str) -> str:
    """The folder with its scheme, resolved as Spark does: one without a scheme is in the default store."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def _filesystem(folder: str):
    from pyarrow import fs

    if "://" in folder:
        filesystem, root = fs.FileSystem.from_uri(folder)
    else:
        filesystem, root = fs.LocalFileSystem(), _local_path(folder)
    return filesystem, root.rstrip("/")


def _local_path(folder: str) -> str:
    """A local path without its file: scheme."""
    if folder.startswith("file:"):
        return folder[len("file:"):]
    return folder


def _write_one(filesystem, root: str, name: str, data: bytes) -> None:
    tmp = f"{root}/.{uuid.uuid4().hex}.tmp"
    with filesystem.open_output_stream(tmp) as out:
        out.write(data)
    filesystem.move(tmp, f"{root}/{name}")


def file_writer(spark: SparkSession, folder: str) -> Callable[[], Callable[[str, bytes], None]]:
    """Create ``folder``; tasks call the result to get a function that writes a file (name, content) into it."""
    folder = qualified(spark, folder)
    filesystem, root = _filesystem(folder)
    filesystem.create_dir(root, recursive=True)

    def connect() -> Callable[[str, bytes], None]:
        filesystem, root = _filesystem(folder)
        return lambda name, data: _write_one(filesystem, root, name, data)

    return connect


def write_files(df: DataFrame, folder: str, relative_prefix: str = "") -> DataFrame:
    """Write ``content`` of every row under ``folder``/``file_name``.

    Names holding '/' or '\\' or equal to '.' or '..' are not written
    (written = false, null length and sha256).  Returns the lazy report
    (file_name, path, length, sha256, written); path is ``relative_prefix`` +
    file_name.
    """
    folder = qualified(df.sparkSession, folder)
    filesystem, root = _filesystem(folder)
    filesystem.create_dir(root, recursive=True)

    def run(batches):
        fs_, root_ = _filesystem(folder)
        for pdf in batches:
            rows = []
            for name, content in zip(pdf["file_name"], pdf["content"]):
                safe = not ("/" in name or "\\" in name or name in (".", ".."))
                written = False
                if safe and content is not None:
                    data = bytes(content)
                    try:
                        _write_one(fs_, root_, name, data)
                        written = True
                    except OSError as err:
                        if err.errno not in REFUSED_NAMES:
                            raise  # a full disk or lost store: Spark retries the task
                if written:
                    rows.append((name, relative_prefix + name, len(data), hashlib.sha256(data).hexdigest(), True))
                else:
                    rows.append((name, relative_prefix + name, None, None, False))
            yield pd.DataFrame(rows, columns=[f.name for f in WRITE_REPORT.fields]).astype({"length": "Int64"})

    return df.select("file_name", "content").mapInPandas(run, WRITE_REPORT)


def write_images(downloads: DataFrame, folder: str) -> DataFrame:
    """Write downloaded images (one row per image_url) as ``folder``/<file_name>; report per distinct file_name.

    When two URLs give one file name, the greater URL's content is written.
    The URLs are compared without the content.
    """
    chosen = downloads.groupBy("file_name").agg(F.max("image_url").alias("image_url")).select("image_url")
    kept = downloads.select("image_url", "file_name", "content").join(chosen.hint("shuffle_hash"), "image_url")
    return write_files(kept, folder, paths.IMAGE_FOLDER)


def write_sidecars(documents: DataFrame, folder: str) -> DataFrame:
    """Write each (image_id, document) as ``folder``/<image_id>.json, overwriting."""
    staged = documents.select(
        F.concat("image_id", F.lit(paths.SIDECAR_SUFFIX)).alias("file_name"),
        F.encode("document", "UTF-8").alias("content"),
    )
    return write_files(staged, folder, paths.SIDECAR_FOLDER)
