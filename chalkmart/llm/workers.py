"""Utilities for distributing this library and its models to the Python workers."""

import io
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import Broadcast, SparkContext
from pyspark.sql import SparkSession

import chalkmart
from chalkmart.sources.folders import Folder, new_shared_folder

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship this library as a zip file so executors can import it without installing it."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(chalkmart.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, new_shared_folder(spark, "code"))
    archive_name = f"chalkmart-{uuid.uuid4().hex}.zip"
    folder.create_file(archive_name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{archive_name}")
    _shipped_contexts.add(spark.sparkContext)


def broadcast_model[Model](spark: SparkSession, model: Model) -> Broadcast[Model]:
    """Broadcast a model of bounded size.

    Each worker reuses its copy across tasks, including any state the model has built or cached.
    """
    ship_library(spark)
    return spark.sparkContext.broadcast(model)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions.

    Use it to repartition small but compute-heavy inputs, which Spark would otherwise coalesce.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
