"""Folders for tables and files that a job keeps between two steps.

They lie in a folder of their own below ``spark.checkpoint.dir``, which the
driver and all executors share. The folder is made once per process and removed
when the process ends, so results that still read from it stay valid until then.
"""

from __future__ import annotations

import atexit
import contextlib
import tempfile
import uuid

from pyarrow import fs
from pyspark.sql import SparkSession

from botsift.session import checkpoint_root

_made: dict[str, str] = {}


def scratch_folder(spark: SparkSession) -> str:
    """This process's folder for intermediate data, as a URI or path that executors can reach too.

    Only a session that runs in a single process may do without ``spark.checkpoint.dir``: it gets a temporary folder.
    """
    alone = spark.sparkContext.master.partition("[")[0] == "local"
    if alone and not spark.conf.get("spark.checkpoint.dir", None):
        checkpoint_root(spark, tempfile.mkdtemp(prefix="botsift-"))
    root = checkpoint_root(spark)
    if root not in _made:
        _made[root] = f"{root.rstrip('/')}/botsift-{uuid.uuid4().hex}"
        atexit.register(_remove, _made[root])
    return _made[root]


def new_path(spark: SparkSession, name: str) -> str:
    return f"{scratch_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's URI or plain path, and the path within it."""
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def _remove(folder: str) -> None:
    with contextlib.suppress(OSError):  # it may never have been written to
        files, path = open_folder(folder)
        files.delete_dir(path)
