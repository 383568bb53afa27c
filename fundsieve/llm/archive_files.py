"""Format-agnostic utilities for reading and writing folders of web archives."""

import gzip
import io
import sys
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundsieve.llm.batches import Batches, map_batches
from fundsieve.llm.frames import store
from fundsieve.sources.files import Folder

Record = dict[str, object]

_GZIP_MAGIC = b"\x1f\x8b"
_OUTPUT_BYTES = 1 << 20
_READ_BYTES = 1 << 24
_MAX_LINE_BYTES = 1 << 20


class RecordStream:
    """Line and block reader with a pushback buffer for re-reading bytes consumed due to an incorrect record length."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._put_back = io.BytesIO()

    def line(self) -> bytes:
        """Read the next line, or the next chunk of an oversized line. Returns empty bytes only at EOF."""
        return self._put_back.readline(_MAX_LINE_BYTES) or self._stream.readline(
            _MAX_LINE_BYTES
        )

    def block(self, length: int) -> bytes:
        """Read `length` bytes, or fewer at EOF. Reads are chunked so a corrupt length does not preallocate memory."""
        chunks = [self._put_back.read(min(length, sys.maxsize))]
        while (length := length - len(chunks[-1])) and (
            chunk := self._stream.read(min(length, _READ_BYTES))
        ):
            chunks.append(chunk)
        return b"".join(chunks)

    def put_back(self, data: bytes) -> None:
        """Push back the most recently read bytes. The last read must have been a call to `line`."""
        position = self._put_back.tell()
        if self._put_back.read(1):
            self._put_back.seek(position - len(data))
        else:
            self._put_back = io.BytesIO(data)


def read_archives(
    spark: SparkSession,
    folder: str,
    pattern: str,
    parse: Callable[[BinaryIO], Iterator[Record]],
    columns_ddl: str,
) -> DataFrame:
    """Read the uncompressed or gzipped files matching `pattern`, using `parse` to extract their records.

    The result has `file`, the columns in `columns_ddl` (including `payload`) and `error`. Each task holds one raw
    file in memory and decompresses it record by record. If decompression fails, the file's last row contains only
    `file` and `error`.
    """
    ddl = f"file string, {columns_ddl}, error string"
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def parse_file(path: str, content: bytes) -> Iterator[Record]:
        stream = io.BytesIO(content)
        try:
            for record in parse(
                gzip.GzipFile(fileobj=stream)
                if content.startswith(_GZIP_MAGIC)
                else stream
            ):
                yield {"file": path, **record}
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield {"file": path, "error": "broken compression"}

    def read_partition(batches: Batches) -> Batches:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                for record in parse_file(path.as_py(), content.as_py()):
                    buffer.append(record)
                    buffered_bytes += 256 + len(record.get("payload", b""))
                    if buffered_bytes >= _OUTPUT_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, schema)
                        buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    files_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .load(folder)
    )
    return map_batches(files_df.select("path", "content"), read_partition, ddl)


def write_archives(
    df: DataFrame,
    folder: str,
    suffix: str,
    serialize: Callable[[str, Iterator[Record]], Iterable[bytes]],
    level: int,
) -> DataFrame:
    """Write one archive per partition to a new or empty `folder` and return a (path, records, bytes) manifest.

    `serialize` converts a file name and its rows to records, each written as a separate gzip member. Files are
    renamed from a temporary path once complete, and task retries use the same final name, so executor failures leave
    no partial or duplicate archives. Executors access the folder through PyArrow filesystems.
    """
    target = Folder(df.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    target.create()
    target_uri = target.qualified_path()

    def write_partition(batches: Batches) -> Batches:
        first = next(batches, None)
        if first is None:
            return
        task_context = TaskContext.get()
        name = f"part-{task_context.partitionId():06d}{suffix}"
        fs, base_path = FileSystem.from_uri(
            quote(target_uri, safe=":/@").replace("s3a://", "s3://")
        )
        temp_path = f"{base_path}/.{name}.{task_context.taskAttemptId()}"
        record_count = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_OUTPUT_BYTES
        ) as stream:
            for record in serialize(
                name,
                chain.from_iterable(
                    batch.to_pylist() for batch in chain([first], batches)
                ),
            ):
                stream.write(gzip.compress(record, level, mtime=0))
                record_count += 1
            file_size = stream.tell()
        fs.move(temp_path, f"{base_path}/{name}")
        yield pa.record_batch(
            {
                "path": [f"{target_uri}/{name}"],
                "records": [record_count],
                "bytes": [file_size],
            }
        )

    return store(
        map_batches(df, write_partition, "path string, records long, bytes long"),
        "archive-list",
    )


def split_http(block: bytes) -> Record:
    """Split a block into `http_head` (including the blank line) and `payload`. Non-HTTP blocks are all payload."""
    if not block.startswith(b"HTTP/"):
        return {"http_head": b"", "payload": block}
    stream = io.BytesIO(block)
    while stream.readline().strip(b"\r\n"):
        pass
    return {"http_head": block[: stream.tell()], "payload": block[stream.tell() :]}
