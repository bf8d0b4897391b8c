"""Byte-level operations on daily files that have no Spark built-in. These run on the executors.

Each input row describes a file by its ``path`` and either its ``content`` or the URI of its root
``folder``. Files read from a folder are streamed, so their size is not limited by task memory.
"""

import hashlib
import posixpath
import sys
import uuid
from collections.abc import Callable, Iterator, Sequence
from fnmatch import fnmatchcase
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import csv, fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 4 << 20
BLOCK_SCHEMA = (
    "path string, block_no int, header binary, block binary, screened_out int"
)
_BLOCK_ARROW_SCHEMA = pa.schema(
    {
        "path": "utf8",
        "block_no": "i4",
        "header": "binary",
        "block": "binary",
        "screened_out": "i4",
    }
)
LISTING_SCHEMA = "path string, length bigint"
_LISTING_ARROW_SCHEMA = pa.schema({"path": "utf8", "length": "i8"})
# Maximum amount of text, in blocks, that a task buffers until a file is known to decompress fully.
_MAX_BUFFERED_BLOCKS = 16

_FileOpener = Callable[[], pa.NativeFile]


class BoundingBoxPrefilter(NamedTuple):
    """Drops lines whose position is definitely outside all ``boxes`` before Spark parses them.

    ``columns`` lists the accepted (longitude, latitude) column name pairs. Blocks with any
    irregularity pass through unfiltered, since the exact filter is always applied downstream.
    """

    boxes: Sequence[tuple[float, float, float, float]]
    columns: Sequence[tuple[str, str]]

    def apply(self, header: bytes, block: bytes) -> tuple[bytes, int]:
        """Return the filtered block and the number of lines dropped."""
        column_names = header.decode(errors="replace").split(",")
        matching_pairs = [
            pair for pair in self.columns if set(pair) <= set(column_names)
        ]
        if len(matching_pairs) != 1 or b"\r" in block:
            return block, 0
        read_options = csv.ReadOptions(
            column_names=column_names, use_threads=False, block_size=len(block) + 1
        )
        convert_options = csv.ConvertOptions(
            include_columns=matching_pairs[0],
            column_types=dict.fromkeys(matching_pairs[0], pa.float64()),
        )
        try:
            positions = csv.read_csv(
                pa.BufferReader(block), read_options, convert_options=convert_options
            )
        except pa.ArrowInvalid:
            return block, 0
        offsets = np.concatenate(
            (
                [0],
                np.flatnonzero(np.frombuffer(block, np.uint8) == ord("\n")) + 1,
                [len(block)],
            )
        )
        if positions.num_rows != len(offsets) - 1:
            return block, 0

        lon, lat = (column.to_numpy() for column in positions.columns)
        in_bounds = np.zeros(len(lon), bool)
        for west, south, east, north in self.boxes:
            in_bounds |= (lon >= west) & (lon <= east) & (lat >= south) & (lat <= north)
        starts = offsets[:-1][in_bounds].tolist()
        ends = offsets[1:][in_bounds].tolist()
        return b"".join(block[start:end] for start, end in zip(starts, ends)), len(
            lon
        ) - len(starts)


def list_folders(
    batches: Iterator[pa.RecordBatch], folder: str, pattern: str, deep: bool
) -> Iterator[pa.RecordBatch]:
    """Expand the directory rows (null ``length``) of a :data:`LISTING_SCHEMA` listing, passing file rows through.

    Each directory is replaced by its files that match ``pattern`` and its subdirectories. If ``deep`` is set,
    subdirectories are expanded recursively.
    """
    filesystem, root = fs.FileSystem.from_uri(folder)
    for batch in batches:
        yield batch.filter(batch["length"].is_valid()).cast(_LISTING_ARROW_SCHEMA)
        for path in batch["path"].filter(batch["length"].is_null()).to_pylist():
            entries = filesystem.get_file_info(
                fs.FileSelector(posixpath.join(root, path), recursive=deep)
            )
            files = [
                entry
                for entry in entries
                if entry.is_file and fnmatchcase(entry.base_name, pattern)
            ]
            subdirs = (
                []
                if deep
                else [entry for entry in entries if entry.type == fs.FileType.Directory]
            )
            rows = [
                {"path": posixpath.relpath(entry.path, root), "length": entry.size}
                for entry in files + subdirs
            ]
            yield pa.RecordBatch.from_pylist(rows, _LISTING_ARROW_SCHEMA)


def _files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, _FileOpener]]:
    resolve_uri = cache(fs.FileSystem.from_uri)
    for batch in batches:
        for row in batch.to_pylist():
            if "content" in row:
                yield row["path"], partial(pa.BufferReader, row["content"])
            else:
                filesystem, root = resolve_uri(row["folder"])
                yield row["path"], partial(
                    filesystem.open_input_file, f"{root}/{row['path']}"
                )


def _iter_text_blocks(open_file: _FileOpener, block_bytes: int) -> Iterator[bytes]:
    """Yield decompressed text in blocks split at line boundaries, with CRLF normalized to LF."""
    with pa.CompressedInputStream(open_file(), "zstd") as stream:
        remainder = b""
        while chunk := stream.read(block_bytes):
            lines, separator, remainder = (remainder + chunk).rpartition(b"\n")
            if separator:
                yield (
                    lines.removesuffix(b"\r").replace(b"\r\n", b"\n")
                    if b"\r" in lines
                    else lines
                )
        if remainder:
            yield remainder.removesuffix(b"\r")


def _iter_file_blocks(
    path: str,
    open_file: _FileOpener,
    block_bytes: int,
    filter_block: Callable[[bytes, bytes], tuple[bytes, int]],
) -> Iterator[tuple]:
    """Yield a file's :data:`BLOCK_SCHEMA` rows, emitting no data until the file is known to decompress fully."""

    def iter_rows() -> Iterator[tuple]:
        header = None
        for block_no, block in enumerate(_iter_text_blocks(open_file, block_bytes)):
            if header is None:
                header, _, block = block.partition(b"\n")
            yield path, block_no, header, *filter_block(header, block)

    buffered_rows = []
    buffered_bytes = 0
    row_iter = iter_rows()
    try:
        for row in row_iter:
            buffered_rows.append(row)
            buffered_bytes += len(row[3])
            if buffered_bytes > _MAX_BUFFERED_BLOCKS * block_bytes:
                for _ in _iter_text_blocks(open_file, block_bytes):
                    pass
                break
    except OSError as error:
        # Re-raise storage errors so that Spark retries the task instead of the file being marked as corrupt.
        if "ZSTD" not in str(error) and "Truncated compressed stream" not in str(error):
            raise
        buffered_rows = []
    if buffered_rows:
        yield from buffered_rows
        yield from row_iter
    else:
        yield path, 0, None, b"", 0


def decompress(
    batches: Iterator[pa.RecordBatch],
    block_bytes: int = BLOCK_BYTES,
    screen: BoundingBoxPrefilter | None = None,
    headers_only: bool = False,
) -> Iterator[pa.RecordBatch]:
    """Decompress files into blocks of lines, at least one per file. A null header marks an unreadable file."""
    filter_block = (
        screen.apply if screen else lambda _, block: (b"" if headers_only else block, 0)
    )
    buffered_rows, buffered_bytes = [], 0
    for path, open_file in _files(batches):
        for row in _iter_file_blocks(path, open_file, block_bytes, filter_block):
            buffered_rows.append(row)
            buffered_bytes += len(path) + len(row[3])
            if buffered_bytes >= block_bytes:
                yield pa.record_batch(
                    list(zip(*buffered_rows)), schema=_BLOCK_ARROW_SCHEMA
                )
                buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield pa.record_batch(list(zip(*buffered_rows)), schema=_BLOCK_ARROW_SCHEMA)


def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each file's checksum, yielding batches of ``path`` and hex-encoded ``sha256``."""
    for batch in batches:
        digests = []
        for _, open_file in _files([batch]):
            with open_file() as file:
                digests.append(hashlib.file_digest(file, "sha256").hexdigest())
        yield pa.record_batch(
            {"path": batch["path"], "sha256": pa.array(digests, pa.string())}
        )


def save(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Write each row's ``content`` to its ``path`` under ``folder``. Writes are atomic and safe under task retries."""
    filesystem, root = fs.FileSystem.from_uri(folder)
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            if posixpath.isabs(path) or ".." in path.split("/"):
                raise ValueError(f"{path} points outside the folder")
            target_path = f"{root}/{path}"
            temp_path = f"{root}/{path}.{uuid.uuid4().hex}"
            filesystem.create_dir(posixpath.dirname(target_path))
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content.as_buffer())
            filesystem.move(temp_path, target_path)
        yield batch.select(["path"])
