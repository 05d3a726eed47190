"""Spark session setup for Python workers on the executors."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from bidtrail.session import (
    configure_session,
    create_scratch_folder,
    set_default_options,
)

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
# Cap the batch size: the JVM and the Python worker each hold several copies, and a 10,000-document batch is large.
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "16MB"}
_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Run `configure_session`, limit the Arrow batch size, and distribute the package source to the executors."""
    configure_session(spark)
    set_default_options(spark, _ARROW_BATCH_CONF)
    if spark.sparkContext in _prepared_contexts:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for path in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                path.relative_to(_PACKAGE_DIR.parent).as_posix(), path.read_bytes()
            )
    scratch_folder = create_scratch_folder(spark)
    archive_name = f"{Path(scratch_folder.path).name}.zip"
    scratch_folder.write_bytes(archive_name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile((scratch_folder / archive_name).path)
    _prepared_contexts.add(spark.sparkContext)
