"""The folder that the driver and all executors share."""

from __future__ import annotations

import os
import uuid
from urllib.parse import unquote, urlparse

from pyspark.sql import SparkSession


def table_folder(spark: SparkSession, name: str) -> str:
    """Where to write a new table below the session's checkpoint folder, on any storage that Spark can write."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return f"{root}/{name}-{uuid.uuid4().hex}"


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the session's checkpoint folder, for files that workers map into memory.

    The checkpoint folder must be mounted under the same path on every node.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    place = urlparse(root or "")
    if not root or place.scheme not in ("", "file"):
        raise ValueError(f"spark.checkpoint.dir must name a folder mounted on all nodes, not {root}")
    folder = os.path.join(unquote(place.path), f"{name}-{uuid.uuid4().hex}")
    os.makedirs(folder)
    return folder
