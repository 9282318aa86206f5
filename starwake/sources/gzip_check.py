"""Verify gzip files on the executors before Spark reads them.

A corrupt gzip fails the whole Spark job, and with ``ignoreCorruptFiles`` Spark keeps the readable
prefix, which would be stored as a permanent undercount. Each file is therefore streamed through
zlib in constant memory first, and Spark reads only those with a valid length and checksum.
"""

from __future__ import annotations

import re
import zlib
from codecs import BOM_UTF8
from collections.abc import Callable, Iterable, Iterator, Sequence
from http.client import HTTPException
from typing import BinaryIO, NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_CHUNK_BYTES = 1 << 20
_FILE_CHECK_SCHEMA = (
    "name string, path string, text_bytes bigint, has_bom boolean, problem string"
)


class FileCheckResult(NamedTuple):
    """The path and uncompressed size of a valid file, or the reason its check failed."""

    name: str
    path: str | None = None
    text_bytes: int = 0
    has_bom: bool = False
    problem: str | None = None


def inspect_gzip_stream(chunks: Iterable[bytes]) -> tuple[int, bool]:
    """Return a gzip stream's uncompressed size in bytes and whether its text starts with a BOM.

    Supports multi-member streams. Raise zlib.error if the stream is corrupt.
    """
    decompressor = zlib.decompressobj(wbits=31)
    size = 0
    prefix = b""
    for chunk in chunks:
        while chunk:
            if decompressor.eof:
                decompressor = zlib.decompressobj(wbits=31)
            decompressed = decompressor.decompress(chunk, 8 * _CHUNK_BYTES)
            size += len(decompressed)
            prefix += decompressed[: len(BOM_UTF8) - len(prefix)]
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    if not decompressor.eof:
        raise zlib.error("the file ends early")
    return size, prefix == BOM_UTF8


def check_in_place(folder_uri: str, name: str) -> FileCheckResult:
    """Verify a file on a shared file system."""
    filesystem, folder = resolve_arrow_path(folder_uri)
    with filesystem.open_input_stream(f"{folder}/{name}", compression=None) as stream:
        return FileCheckResult(
            name, f"{folder_uri}/{name}", *inspect_gzip_stream(_iter_chunks(stream))
        )


def check_download(
    open_url: Callable[[str], BinaryIO], base_url: str, landing_uri: str, name: str
) -> FileCheckResult:
    """Download a file to a shared folder and verify it in the same pass."""
    # Use one folder per attempt so retried or speculative tasks cannot overwrite each other.
    attempt_uri = f"{landing_uri}/{uuid4().hex}"
    filesystem, folder = resolve_arrow_path(attempt_uri)
    with open_url(f"{base_url}/{name}") as response:
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(
            f"{folder}/{name}", compression=None
        ) as sink:
            return FileCheckResult(
                name,
                f"{attempt_uri}/{name}",
                *inspect_gzip_stream(_iter_chunks(response, sink)),
            )


def check_files(
    spark: SparkSession,
    names: Sequence[str],
    check: Callable[[str], FileCheckResult],
    parallelism: int,
) -> list[FileCheckResult]:
    """Run ``check`` for each file name on the executors, recording failures in ``problem``."""
    if not names:
        return []
    schema = StructType.fromDDL(_FILE_CHECK_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def check_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                _try_check_file(check, names[index])
                for index in batch["id"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(
                [result._asdict() for result in results], arrow_schema
            )

    index_df = spark.range(len(names), numPartitions=min(len(names), parallelism))
    return [
        FileCheckResult(*row)
        for row in index_df.mapInArrow(check_batches, schema).collect()
    ]


def _try_check_file(
    check: Callable[[str], FileCheckResult], name: str
) -> FileCheckResult:
    try:
        return check(name)
    except zlib.error as error:
        return FileCheckResult(name, problem=f"damaged: {error}")
    except FileNotFoundError:
        return FileCheckResult(name, problem="absent")
    except HTTPError as error:
        return FileCheckResult(
            name, problem="absent" if error.code == 404 else f"failed: {error}"
        )
    except (OSError, HTTPException) as error:
        return FileCheckResult(name, problem=f"failed: {error}")


def _iter_chunks(stream: BinaryIO, sink: BinaryIO | None = None) -> Iterator[bytes]:
    while chunk := stream.read(_CHUNK_BYTES):
        if sink is not None:
            sink.write(chunk)
        yield chunk


def resolve_arrow_path(hadoop_uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path."""
    return FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", hadoop_uri), safe="/:@")
    )
