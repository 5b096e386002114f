"""Locate and read tokenizer files. Their contents are serialized with the tasks, so executors need no local copy."""

import os
from pathlib import Path

from pyspark.sql import SparkSession

from cityloom.sources import filesystem


def tokenizer_file_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Pass the folder that holds {filename}, or set TOKENIZER_DIR")
    return f"{directory.rstrip('/')}/{filename}"


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a file from a local path or from a URI on any of the cluster's file systems."""
    return (
        filesystem.read_bytes(spark, path) if "://" in path else Path(path).read_bytes()
    )
