"""Output files written directly by tasks, with a manifest that makes task retries safe."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

from growthlens.sources.folders import Folder
from growthlens.sources.task_files import create_file

# Table stored alongside the output that lists the files written by committed task attempts.
MANIFEST = "manifest"


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create an output folder and return its URI. Raise FileExistsError if it already contains a manifest."""
    folder = Folder(spark, path)
    if folder.exists(MANIFEST):
        raise FileExistsError(f"{path} already holds a set of files.")
    return folder.make()


@contextmanager
def new_file(
    folder: str, stem: str, suffix: str
) -> Iterator[tuple[str, pa.NativeFile]]:
    """Create a file and yield its name and stream. Names are unique, so task attempts cannot overwrite each other."""
    name = f"{stem}-{uuid.uuid4().hex[:12]}{suffix}"
    with create_file(f"{folder}/{name}") as stream:
        yield name, stream
