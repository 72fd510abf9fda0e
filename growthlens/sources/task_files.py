"""Whole files as tasks read and write them, on any file system that Arrow knows (local, HDFS, S3, GCS).

Files are named by URIs, which `Folder.make` and `Folder.uri` give.
"""

from __future__ import annotations

import os
import posixpath
import string
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

# Arrow's codec for each extension of a compressed file.
CODECS = {
    "gz": "gzip",
    "gzip": "gzip",
    "deflate": "gzip",
    "bz2": "bz2",
    "zst": "zstd",
    "zstd": "zstd",
}


def file_exists(uri: str) -> bool:
    """Whether there is a file at `uri`."""
    files, path = _resolve_filesystem(uri)
    return files.get_file_info(path).is_file


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for reads at any position."""
    files, path = _resolve_filesystem(uri)
    return files.open_input_file(path)


def is_compressed(uri: str) -> bool:
    """Whether the extension of a file names one of the `CODECS`."""
    return uri.rpartition(".")[2] in CODECS


def open_stream(uri: str) -> pa.NativeFile:
    """Open a file to be read from its start, and decompressed if it `is_compressed`."""
    files, path = _resolve_filesystem(uri)
    return files.open_input_stream(path, compression=CODECS.get(uri.rpartition(".")[2]))


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """A stream whose bytes appear at `uri` all at once when the block ends well, and never otherwise."""
    files, path = _resolve_filesystem(uri)
    draft = f"{posixpath.dirname(path)}/_draft-{uuid.uuid4().hex}"
    files.create_dir(posixpath.dirname(path))
    with files.open_output_stream(draft, buffer_size=1 << 20) as stream:
        yield stream
    files.move(draft, path)


def is_mounted(uri: str) -> bool:
    """Whether `uri` lies on a mounted file system, such as NFS or Lustre, where a file can have many writers."""
    return uri.startswith("file:")


@contextmanager
def write_at(uri: str, offset: int) -> Iterator[BinaryIO]:
    """A stream into a file that `is_mounted`, from `offset` on. The rest of the file is left to other writers."""
    files, path = _resolve_filesystem(uri)
    files.create_dir(posixpath.dirname(path))
    # An NFS client may round a cached write up to whole pages, over its neighbour's bytes, but not a synchronous one.
    with open(
        os.open(path, os.O_WRONLY | os.O_CREAT | os.O_DSYNC, 0o666), "wb"
    ) as stream:
        stream.seek(offset)
        yield stream


def rename_file(uri: str, new_uri: str) -> None:
    """Give a file another name on its file system."""
    files, path = _resolve_filesystem(uri)
    files.move(path, _resolve_filesystem(new_uri)[1])


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        quote(uri, safe=string.punctuation).replace("s3a://", "s3://", 1)
    )
