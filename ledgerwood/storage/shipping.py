"""Distribute this library so that executors can import it."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import SparkSession

import ledgerwood
from ledgerwood.storage.scratch import create_scratch_folder

_CONTEXTS_WITH_LIBRARY = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship the package via shared storage once per context, in case it is only a local checkout."""
    package = Path(ledgerwood.__file__).parent
    if spark.sparkContext in _CONTEXTS_WITH_LIBRARY or not package.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package.rglob("*.py")):
            archive.writestr(
                str(module.relative_to(package.parent)), module.read_bytes()
            )
    scratch_dir = create_scratch_folder(spark).absolute()
    zip_path = scratch_dir / f"{scratch_dir.name}.zip"
    zip_path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.uri)
    _CONTEXTS_WITH_LIBRARY.add(spark.sparkContext)
