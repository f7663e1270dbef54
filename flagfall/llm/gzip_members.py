"""Files of concatenated gzip members, written and read inside tasks. Any member can be read alone by its byte range."""

import gzip
import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

from pyarrow import fs

COMPRESSION_LEVEL = 4


def write_members(
    folder: str,
    suffix: str,
    members: Iterable[tuple[bytes, tuple]],
    max_bytes: float = math.inf,
    preamble: Callable[[str], bytes] | None = None,
) -> Iterator[tuple]:
    """Write each (content, details) as a member and yield the details followed by its file, offset and length.

    A new file, which begins with ``preamble(name)``, starts once one holds ``max_bytes``. File names are never used
    twice, so what a lost task attempt leaves behind is not listed anywhere and does no harm.
    """
    files, path = _resolve_filesystem(folder)
    stream = None
    try:
        for content, details in members:
            if stream is None:
                name = f"{uuid.uuid4().hex}{suffix}"
                files.create_dir(path)
                stream = files.open_output_stream(
                    f"{path}/{name}", compression=None, buffer_size=1 << 20
                )
                offset = stream.write(_compress(preamble(name))) if preamble else 0
            length = stream.write(_compress(content))
            yield *details, name, offset, length
            offset += length
            if offset >= max_bytes:
                stream = stream.close()
    finally:
        if stream is not None:
            stream.close()


def member_reader(folder: str) -> Callable[[str, int, int], bytes]:
    """A function of file name, offset and length that fetches just that range and unpacks it, checking its CRC."""
    files, path = _resolve_filesystem(folder)
    opened = lru_cache(maxsize=8)(lambda name: files.open_input_file(f"{path}/{name}"))
    return lambda name, offset, length: gzip.decompress(
        opened(name).read_at(length, offset)
    )


def _compress(content: bytes) -> bytes:
    return gzip.compress(content, COMPRESSION_LEVEL, mtime=0)


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Arrow's view of a fully qualified Hadoop path."""
    scheme, rest = folder.split(":", 1)
    if scheme == "file":
        return fs.LocalFileSystem(), rest
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")
