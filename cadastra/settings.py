"""Where the library writes: a lake root on shared storage, read from the session.

``spark.cadastra.lakeRoot`` names the root explicitly.  Without it the
library uses a ``cadastra`` folder inside the cluster's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster is shared storage by
definition.  The library never invents a machine-local folder.
"""

from __future__ import annotations

import hashlib
import urllib.parse

from pyspark.sql import SparkSession

LAKE_ROOT_CONF = "spark.cadastra.lakeRoot"


def lake_root(spark: SparkSession) -> str:
    """Root folder for silver, quarantine, merge state and stream checkpoints."""
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None)
    if not ckpt and (own := spark.sparkContext.getCheckpointDir()):
        # setCheckpointDir makes a new folder for each session in the one it was given; that one stays
        ckpt = own.rstrip("/").rsplit("/", 1)[0]
    if not ckpt:
        raise RuntimeError(f"set {LAKE_ROOT_CONF} or spark.checkpoint.dir to a shared folder")
    return ckpt.rstrip("/") + "/cadastra"


def lake_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([lake_root(spark), *parts])


def area_key(bronze_dir: str) -> str:
    """A short stable name for a bronze area, so state kept for one input never mixes with another's."""
    return hashlib.sha1(bronze_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]


def mounted_path(path: str) -> str:
    """``posix_path`` of a folder that tasks write to with ordinary file calls, so it must be one that all executors have mounted."""
    found = posix_path(path)
    if "://" in found:
        raise ValueError(f"files are written to a folder that all executors have mounted, not to {path}")
    return found


def posix_path(path: str) -> str:
    """A local or mounted path from a path or ``file:`` URI (for code that uses the file system directly)."""
    parsed = urllib.parse.urlparse(path)
    return parsed.path if parsed.scheme == "file" else path
