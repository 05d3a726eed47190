"""Direct file I/O from tasks, in a folder accessible to all executors."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs


@dataclass(frozen=True)
class SharedFiles:
    """Reads and writes files under a Hadoop `uri` on a mounted file system, HDFS or an object store."""

    uri: str

    def create(self, name: str) -> pa.NativeFile:
        filesystem, folder = self._locate()
        return filesystem.open_output_stream(f"{folder}/{name}")

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random access, using a memory map on mounted file systems and range reads elsewhere."""
        filesystem, folder = self._locate()
        open_file = (
            pa.memory_map
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file
        )
        return open_file(f"{folder}/{name}")

    def _locate(self) -> tuple[fs.FileSystem, str]:
        scheme, _, path = self.uri.partition(":")
        if scheme == "file":
            return fs.LocalFileSystem(), path
        return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else self.uri)
