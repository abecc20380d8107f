"""Inspect Parquet files on the executors to identify their schemas and detect corruption."""

import hashlib
import io
import re
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from marketlake.sources.paths import PARQUET_SUFFIX

# Sentinel ``layout`` for a directory named like a Parquet file, which a file glob would also match.
SUBFOLDER = "folder"

_NAMES = pa.list_(pa.string())
_FILE = pa.schema(
    {"path": pa.string(), "layout": pa.string(), "untyped": _NAMES, "nanos": _NAMES}
)
_ROWS_AT_ONCE = 1024

# Without these options, PyArrow fetches whole column chunks and may buffer them until end of file.
_PAGE_BY_PAGE = {"pre_buffer": False, "buffer_size": 1 << 18}


class StorageReadError(RuntimeError):
    """A storage I/O failure. It does not imply that the file is corrupt, so it fails the task."""


def inspect_files(files_df: DataFrame, top: str, verify: bool) -> DataFrame:
    """Return schema metadata for each file in a ``binaryFile`` scan of the root directory ``top``.

    The output columns are ``path``, ``layout`` (a schema hash), ``untyped`` (columns stored with
    the null type because they have no values) and ``nanos`` (nanosecond timestamp columns).

    ``layout`` is null if the footer is invalid or, with ``verify``, if any page is corrupt.
    """
    # PyArrow reads only the bytes it needs. If it cannot access the storage, Spark loads the file.
    content_sql = "binary(NULL)" if _arrow_reaches(top) else "content"
    input_df = files_df.selectExpr(
        "_metadata.file_path AS uri", f"{content_sql} AS content"
    )
    return input_df.mapInArrow(
        partial(_inspect_batches, verify), from_arrow_schema(_FILE)
    )


def describe_file(source: pa.NativeFile, verify: bool) -> dict:
    """Return the schema metadata of an open Parquet file, or an empty dict if it is corrupt."""
    try:
        parquet_file = pq.ParquetFile(
            _StorageErrorWrapper(source),
            page_checksum_verification=True,
            **_PAGE_BY_PAGE,
        )
        for _ in (
            parquet_file.iter_batches(_ROWS_AT_ONCE, use_threads=False)
            if verify
            else ()
        ):
            pass
        schema = parquet_file.schema_arrow
    except (pa.ArrowInvalid, OSError):
        return {}
    int64_cols = {
        column.path for column in parquet_file.schema if column.physical_type == "INT64"
    }
    timestamp_fields = [
        column for column in schema if pa.types.is_timestamp(column.type)
    ]
    nanos_cols = [
        column.name
        for column in timestamp_fields
        if column.type.unit == "ns" and column.name in int64_cols
    ]
    schema_signature = repr(
        [
            (column.name, str(column.type), column.name in nanos_cols)
            for column in schema
        ]
    )
    return {
        "layout": hashlib.sha256(schema_signature.encode()).hexdigest(),
        "untyped": [column.name for column in schema if pa.types.is_null(column.type)],
        "nanos": nanos_cols,
    }


class _StorageErrorWrapper(io.RawIOBase):
    """File wrapper that re-raises storage errors as ``StorageReadError``.

    PyArrow also raises ``OSError`` for corrupt data, so the two would otherwise be ambiguous.
    """

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source

    def readable(self) -> bool:
        return True

    def read(self, size: int = -1) -> bytes:
        return self._fetch("read", None if size < 0 else size)

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._fetch("seek", offset, whence)

    def tell(self) -> int:
        return self._fetch("tell")

    def _fetch(self, method_name: str, *args: int | None) -> bytes | int:
        try:
            return getattr(self._source, method_name)(*args)
        except OSError as error:
            raise StorageReadError(str(error)) from error


def _inspect_batches(
    verify: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records = []
        for uri, content in zip(batch["uri"].to_pylist(), batch["content"]):
            path = unquote(uri)
            source = (
                pa.BufferReader(content.as_buffer())
                if content.is_valid
                else _open(path)
            )
            with source:
                records.append({"path": path, **describe_file(source, verify)})
            for folder_match in re.finditer(f"{re.escape(PARQUET_SUFFIX)}(?=/)", path):
                records.append(
                    {"path": path[: folder_match.end()], "layout": SUBFOLDER}
                )
        yield pa.RecordBatch.from_pylist(records, _FILE)


def _open(path: str) -> pa.NativeFile:
    filesystem, fs_path = _resolve_arrow_path(path)
    return filesystem.open_input_file(fs_path)


def _resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", quote(path, safe=":/@")))


def _arrow_reaches(path: str) -> bool:
    try:
        filesystem, fs_path = _resolve_arrow_path(path)
        return filesystem.get_file_info(fs_path).type != FileType.NotFound
    except (pa.ArrowException, OSError):
        return False
