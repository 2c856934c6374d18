"""Files that tasks write to, and read ranges from, a folder that all executors share."""

from __future__ import annotations

import hashlib
import zlib
from uuid import uuid4

from pyarrow.fs import FileSystem

_GZIP_WBITS = zlib.MAX_WBITS | 16
_MAX_OPEN_FILES = 16


class GzipMemberWriter:
    """A new file of gzip members, each of which can be read without the others.

    The file stays hidden until it is finished, and is then named after its content. A task that is run twice thus
    cannot change a file which another attempt has reported.
    """

    def __init__(self, location: str):
        self._store, self._folder = FileSystem.from_uri(location)
        self._draft = f"{self._folder}/_draft-{uuid4().hex}"
        self._stream = self._store.open_output_stream(self._draft, buffer_size=1 << 20)
        self._digest = hashlib.sha256()
        self.size = 0

    def append(self, content: bytes) -> tuple[int, int]:
        """Add a member, and give its offset and length."""
        member = zlib.compress(content, wbits=_GZIP_WBITS)
        self._stream.write(member)
        self._digest.update(member)
        self.size += len(member)
        return self.size - len(member), len(member)

    def finish(self, extension: str) -> str:
        """Publish the file, and give its name."""
        self._stream.close()
        name = f"{self._digest.hexdigest()[:32]}.{extension}.gz"
        self._store.move(self._draft, f"{self._folder}/{name}")
        return name


class GzipMemberReader:
    """Range reads of gzip members from the files in a folder."""

    def __init__(self, location: str):
        self._store, self._folder = FileSystem.from_uri(location)
        self._open = {}

    def read(self, file: str, offset: int, length: int) -> bytes:
        """The content of one member. Damage is noticed by its checksum, and raises an error."""
        if file not in self._open:
            if len(self._open) == _MAX_OPEN_FILES:
                self._open.pop(next(iter(self._open))).close()
            self._open[file] = self._store.open_input_file(f"{self._folder}/{file}")
        return zlib.decompress(
            self._open[file].read_at(length, offset), wbits=_GZIP_WBITS
        )
