"""Ship this package to Python workers, for the Python data sources that run there."""

from __future__ import annotations

import os
import tempfile
import threading
import zipfile

from pyspark.sql import SparkSession

_LOCK = threading.Lock()
_MARKER = "parcelflow.package.shipped"


def ship_package(spark: SparkSession) -> None:
    """Zip the ``parcelflow`` package once per session and add it with ``addPyFile``."""
    if spark.conf.get(_MARKER, None) == "true":
        return
    with _LOCK:
        root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        folder = tempfile.mkdtemp(prefix="parcelflow-package-")
        archive = os.path.join(folder, "parcelflow.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for base, _, files in os.walk(root):
                for name in files:
                    if name.endswith(".py"):
                        full = os.path.join(base, name)
                        zf.write(full, os.path.join("parcelflow", os.path.relpath(full, root)))
        spark.sparkContext.addPyFile(archive)
        spark.conf.set(_MARKER, "true")
