"""List, read, write and move files inside tasks, where Spark provides no file system API.

Files are identified by URI. This module is pickled by value and sent to executors with the task,
so it must not import the rest of the package.
"""

import io
import re
import sys
from collections.abc import Iterable, Iterator
from itertools import batched
from posixpath import dirname
from urllib.parse import quote

from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 8 << 20
_LINES_PER_WRITE = 10_000


class Folder:
    """A directory on a Hadoop-compatible file system. File names are relative to it."""

    def __init__(self, uri: str):
        self._uri = uri.rstrip("/")
        self.system, self._root = FileSystem.from_uri(
            re.sub(r"^s3[an]:", "s3:", self._uri)
        )

    def path(self, name: str) -> str:
        return f"{self._root}/{name}".rstrip("/")

    def uri(self, name: str) -> str:
        return f"{self._uri}/{quote(name, safe='/=')}"

    def entries(
        self, subdir: str = "", recursive: bool = False
    ) -> Iterator[tuple[str, bool]]:
        """Yield ``(name, is_file)`` for each entry in a subdirectory, which need not exist.

        Like Spark's readers, this skips names that begin with a dot or an underscore.
        """
        selector = FileSelector(
            self.path(subdir), allow_not_found=True, recursive=recursive
        )
        for entry in self.system.get_file_info(selector):
            name = entry.path.removeprefix(f"{self._root}/")
            if not re.search(r"(^|/)[._]|\._COPYING_$", name):
                yield name, entry.is_file

    def names(self, subdir: str) -> list[str]:
        """Recursively list the files in a subdirectory, including empty files."""
        return [
            name for name, is_file in self.entries(subdir, recursive=True) if is_file
        ]

    def has(self, name: str) -> bool:
        return self.system.get_file_info(self.path(name)).type != FileType.NotFound

    def read_bytes(self, name: str) -> bytes:
        with self.system.open_input_stream(self.path(name), compression=None) as file:
            return file.read()

    def read_lines(self, name: str) -> Iterator[list[str]]:
        """Yield a text file's lines in blocks, inferring compression from the file extension."""
        stream = self.system.open_input_stream(self.path(name))
        with io.TextIOWrapper(stream, "utf-8-sig", errors="replace") as file:
            while block := file.read(BLOCK_BYTES) + file.readline():
                yield block.removesuffix("\n").split("\n")

    def write_lines(self, name: str, lines: Iterable[bytes]) -> None:
        """Write lines to a text file, creating parent directories as needed."""
        self.system.create_dir(dirname(self.path(name)))
        with self.system.open_output_stream(self.path(name), compression=None) as file:
            for block in batched(lines, _LINES_PER_WRITE):
                file.write(b"\n".join(block) + b"\n")

    def move_to(self, target: "Folder", name: str) -> None:
        """Move a file within one file system without overwriting the target.

        A missing source file is treated as already moved.
        """
        if not self.has(name):
            return
        if target.has(name):
            raise FileExistsError(
                f"Cannot move {self.uri(name)}: {target.uri(name)} exists"
            )
        self.system.create_dir(dirname(target.path(name)))
        self.system.move(self.path(name), target.path(name))
