"""Writing whole files from a table of their bytes."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame


def write_files(files: DataFrame, folder: str) -> None:
    """Write each row of ``files`` (``file_name, content``) as one file under ``folder``,
    byte for byte.

    The tasks write the files themselves. A file appears under its name only when it is
    complete, so a repeated task replaces it and a lost one leaves no part of it. Names
    with a slash are refused.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder if "://" in folder else folder.removeprefix("file:"))
        store.create_dir(root)
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                if not name or "/" in name:
                    raise ValueError(f"not a file name: {name!r}")
                part = f"{root}/.{uuid.uuid4().hex}"
                with store.open_output_stream(part) as out:
                    out.write(content.as_buffer() or b"")
                store.move(part, f"{root}/{name}")
            yield batch.select([0])

    files.select("file_name", "content").mapInArrow(write, "file_name string").count()
