"""Where jobs keep their working data.

Jobs that write (loads, stream checkpoints, lineage cuts) work in the shared
folder the cluster names in ``spark.checkpoint.dir``, read from the session.
"""

from __future__ import annotations

import hashlib


def shared_dir(spark) -> str:
    """The session's checkpoint folder, shared by every executor."""
    path = spark.sparkContext.getCheckpointDir()
    if path is None:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if path is None:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor shares")
    return path.rstrip("/")


def work_dir(spark, *parts: str) -> str:
    """A folder under the shared folder for one job's tables and checkpoints."""
    return "/".join([shared_dir(spark), "salesframe", *parts])


def data_key(data_dir: str) -> str:
    """Short stable name of an input folder, to keep outputs of different inputs apart."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
