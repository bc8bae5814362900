"""Spark session setup and distribution of this package to executors."""

import io
import json
import zipfile
from collections.abc import Iterable, Mapping
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayrank.sources.storage import create_file, new_scratch_path

# Default configuration for the jobs. Operators also work in a session built without it.
DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_shipped_to = WeakSet()
_ship_lock = Lock()


def build_session(master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Get or create a Spark session; ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("stayrank").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a small driver-side result, such as trees or a training curve."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


def save_constants(spark: SparkSession, path: str, constants: Mapping) -> None:
    """Write a small mapping of fitted parameters to a new JSON file."""
    create_file(spark, path, json.dumps(constants).encode())


def load_constants(spark: SparkSession, path: str) -> dict:
    """Read a JSON file written by ``save_constants``."""
    return json.loads(spark.read.text(path).first()[0])


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so tasks can import it without installing it."""
    with _ship_lock:
        if spark.sparkContext in _shipped_to:
            return
        package_dir = Path(__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module_path in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        zip_path = new_scratch_path(spark, package_dir.name) + ".zip"
        create_file(spark, zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
        _shipped_to.add(spark.sparkContext)
