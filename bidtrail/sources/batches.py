"""A table with one directory per batch, so batch writes are idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from bidtrail.sources.folders import Folder

_COMPLETION_FILE = "_complete"


class BatchTable:
    """A table stored as Parquet files in `<folder>/batch=<batch_id>/`."""

    def __init__(self, folder: Folder, schema: StructType):
        self.folder = folder
        self.schema = schema

    def put(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch, overwriting any output from an interrupted attempt."""
        folder = self._folder_of(batch_id)
        df.write.parquet(folder.path, "overwrite")
        folder.write_text(_COMPLETION_FILE, "")

    def batches(self) -> list[int]:
        """Return the committed batch IDs. Assumes in-order writes, so only the last batch can be incomplete."""
        names = (name for name in self.folder.names() if name.startswith("batch="))
        batch_ids = sorted(int(name.removeprefix("batch=")) for name in names)
        if batch_ids and not self._folder_of(batch_ids[-1]).holds(_COMPLETION_FILE):
            batch_ids.pop()
        return batch_ids

    def read(self) -> DataFrame:
        """Read all committed batches."""
        paths = (self._folder_of(batch_id).path for batch_id in self.batches())
        return self.folder.spark.read.schema(self.schema).parquet(*paths)

    def _folder_of(self, batch_id: int) -> Folder:
        return self.folder / f"batch={batch_id}"
