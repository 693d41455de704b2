"""Distribute this package to the executors so that tasks can import it."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from chatmood.scratch import create_scratch_dir
from chatmood.sources import filesystem

_ARCHIVE_NAME = "chatmood.zip"


def distribute_package(spark: SparkSession) -> None:
    """Zip the package source and ship it to the executors, unless ``--py-files`` or an earlier call already did."""
    if any(
        file_uri.endswith(f"/{_ARCHIVE_NAME}")
        for file_uri in spark.sparkContext.listFiles
    ):
        return
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    archive_path = f"{create_scratch_dir(spark, 'library')}/{_ARCHIVE_NAME}"
    filesystem.create_file(spark, archive_path, buffer.getvalue())
    spark.sparkContext.addPyFile(filesystem.qualify_path(spark, archive_path))
