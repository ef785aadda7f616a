"""Distribute this library to executors so that their Python workers can import it."""

from __future__ import annotations

from io import BytesIO
from pathlib import Path
from threading import Lock
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

from ledgercheck.files import TemporaryFolder
from ledgercheck.scratch import get_shared_folder

_PACKAGE_DIR = Path(__file__).parent
_ARCHIVE_NAME = "ledgercheck-sources.zip"
_CONTEXTS_WITH_LIBRARY: WeakSet[SparkContext] = WeakSet()
_SHIP_LOCK = Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the library's source files to all current and future executors, once per application.

    Skipped if the library was loaded from an archive, since ``--py-files`` already shipped it.
    """
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if sc not in _CONTEXTS_WITH_LIBRARY and _PACKAGE_DIR.is_dir():
            folder = TemporaryFolder(
                spark, get_shared_folder(spark), "ledgercheck-code"
            )
            folder.write_bytes(_ARCHIVE_NAME, _zip_sources())
            sc.addPyFile(folder.path(_ARCHIVE_NAME))
            _CONTEXTS_WITH_LIBRARY.add(sc)


def _zip_sources() -> bytes:
    buffer = BytesIO()
    with ZipFile(buffer, "w") as archive:
        for path in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                path.relative_to(_PACKAGE_DIR.parent).as_posix(), path.read_bytes()
            )
    return buffer.getvalue()
