"""Planar geometry columns backed by JTS, the geometry library bundled with Spark.

The per-row work (parse, validate, repair, subdivide) runs in JVM-side Java UDFs so it
stays next to the rest of the plan: no rows cross into Python. The Java source lives in
``parcelflow/java``. On first use it is compiled against the running Spark's jars and
added to the session with ``ADD JAR``, which also ships it to every executor. A prebuilt
jar can be named with the Spark setting ``parcelflow.geometry.jar`` instead, which is the
better choice on clusters whose driver has no JDK.
"""

from __future__ import annotations

import glob
import hashlib
import os
import subprocess
import tempfile
import threading
import zipfile

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_JAVA_SOURCE = os.path.join(os.path.dirname(os.path.dirname(__file__)), "java", "GeometryUdfs.java")
_PREFIX = "parcelflow.geometry.GeometryUdfs$"
_LOCK = threading.Lock()

PARSE_TYPE = "struct<status:string,geometry_type:string,vertices:bigint,wkb:binary>"
MEASURE_TYPE = "struct<geometry_type:string,vertices:bigint,is_valid:boolean,area:double,parts:bigint>"
REPAIR_TYPE = (
    "struct<is_valid:boolean,is_simple:boolean,candidate:boolean,repair_type:string,"
    "outcome:string,changed:boolean,wkb:binary,geometry_type:string,parts:bigint,area:double>"
)
BOUNDS_TYPE = "struct<min_x:double,min_y:double,max_x:double,max_y:double>"
SUBDIVIDE_TYPE = "array<struct<wkb:binary,vertices:bigint,area:double>>"
QUARTERS_TYPE = f"array<struct<cell:{BOUNDS_TYPE},wkb:binary,area:double>>"

_UDFS = {
    "pf_geom_parse": ("ParseWkt", PARSE_TYPE),
    "pf_geom_measure": ("Measure", MEASURE_TYPE),
    "pf_geom_repair": ("Repair", REPAIR_TYPE),
    "pf_geom_subdivide": ("Subdivide", SUBDIVIDE_TYPE),
    "pf_geom_bounds": ("Bounds", BOUNDS_TYPE),
    "pf_geom_holds_point": ("HoldsPoint", "boolean"),
    "pf_geom_shared_area": ("SharedArea", "double"),
    "pf_geom_clip": ("Clip", "binary"),
    "pf_geom_unite_quarters": ("UniteQuarters", QUARTERS_TYPE),
    "pf_geom_as_text": ("AsText", "string"),
}


def _spark_jars_dir() -> str:
    import pyspark

    home = os.environ.get("SPARK_HOME") or os.path.dirname(pyspark.__file__)
    return os.path.join(home, "jars")


def _build_jar() -> str:
    """Compile the UDF source once per source version; returns the jar path."""
    with open(_JAVA_SOURCE, "rb") as fh:
        digest = hashlib.sha256(fh.read()).hexdigest()[:16]
    cache = os.path.join(tempfile.gettempdir(), f"parcelflow-geometry-{digest}")
    jar = os.path.join(cache, "parcelflow-geometry.jar")
    if os.path.exists(jar):
        return jar
    os.makedirs(cache, exist_ok=True)
    build = tempfile.mkdtemp(prefix="classes-", dir=cache)
    classpath = os.pathsep.join(sorted(glob.glob(os.path.join(_spark_jars_dir(), "*.jar"))))
    subprocess.run(
        ["javac", "-nowarn", "-encoding", "UTF-8", "--release", "17", "-cp", classpath, "-d", build, _JAVA_SOURCE],
        check=True,
        capture_output=True,
    )
    partial = jar + f".{os.getpid()}.part"
    with zipfile.ZipFile(partial, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(build):
            for name in files:
                full = os.path.join(root, name)
                zf.write(full, os.path.relpath(full, build))
    os.replace(partial, jar)
    return jar


def register_geometry_functions(spark: SparkSession) -> None:
    """Make the ``pf_geom_*`` SQL functions available in this session (idempotent)."""
    marker = "parcelflow.geometry.registered"
    if spark.conf.get(marker, None) == "true":
        return
    with _LOCK:
        jar = spark.conf.get("parcelflow.geometry.jar", None) or _build_jar()
        spark.sql(f"ADD JAR '{jar}'")
        for name, (cls, rtype) in _UDFS.items():
            spark.udf.registerJavaFunction(name, _PREFIX + cls, rtype)
        spark.conf.set(marker, "true")


def parse_wkt(col: Column | str) -> Column:
    """struct(status, geometry_type, vertices, wkb) of a WKT text column."""
    return F.call_function("pf_geom_parse", F.col(col) if isinstance(col, str) else col)


def measure(wkb: Column | str) -> Column:
    """struct(geometry_type, vertices, is_valid, area, parts) of a WKB column."""
    return F.call_function("pf_geom_measure", F.col(wkb) if isinstance(wkb, str) else wkb)


def repair(wkb: Column | str, mode: str = "all") -> Column:
    """Classify and repair a WKB geometry; see ``GeometryUdfs.Repair``."""
    return F.call_function("pf_geom_repair", F.col(wkb) if isinstance(wkb, str) else wkb, F.lit(mode))


def subdivide(wkb: Column | str, max_vertices: int = 256) -> Column:
    """array(struct(wkb, vertices, area)) of bounded-size pieces of a valid geometry."""
    return F.call_function("pf_geom_subdivide", F.col(wkb) if isinstance(wkb, str) else wkb, F.lit(int(max_vertices)))


def as_text(wkb: Column | str) -> Column:
    """WKT text of a WKB geometry."""
    return F.call_function("pf_geom_as_text", F.col(wkb) if isinstance(wkb, str) else wkb)


def bounds(wkb: Column | str) -> Column:
    """struct(min_x, min_y, max_x, max_y) of a WKB geometry; null without coordinates."""
    return F.call_function("pf_geom_bounds", F.col(wkb) if isinstance(wkb, str) else wkb)


def holds_point(wkb: Column, x: Column, y: Column) -> Column:
    """Whether a place lies in a WKB geometry or on its outline."""
    return F.call_function("pf_geom_holds_point", wkb, x, y)


def shared_area(first: Column, second: Column) -> Column:
    """Planar area that two valid WKB geometries share."""
    return F.call_function("pf_geom_shared_area", first, second)


def clip(wkb: Column | str, cell: Column | str) -> Column:
    """The part of a WKB geometry's area in a cell; null if there is none."""
    return F.call_function("pf_geom_clip", wkb, cell)


def unite_quarters(wkbs: Column | str, cell: Column | str, divide: Column) -> Column:
    """array(struct(cell, wkb, area)): the union of an array of WKB geometries in each quarter of a cell.

    Without ``divide`` the union stays whole, and only its area is returned.
    """
    return F.call_function("pf_geom_unite_quarters", wkbs, cell, divide)
