"""Distribute this library to the executors, so that tasks can import it without having it installed."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from cartilha.scratch import get_application_folder
from cartilha.storage import Location

_shipped_app_ids: set[str] = set()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the library and distribute it with ``addPyFile``, once per application.

    Does nothing if the library runs from a zip file, since that was already submitted with the application.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        zip_location = Location(spark, get_application_folder(spark)).child(
            "cartilha-modules.zip"
        )
        zip_location.create_bytes(buffer.getvalue())
        sc.addPyFile(zip_location.qualified())
        _shipped_app_ids.add(sc.applicationId)
