"""Token ids in binary files of independent zstandard frames.

A file holds documents in ascending id order.  Frames are cut between
documents, so one can be read alone.  Two skippable frames end the file, so any
zstandard tool can also decompress it whole: an index of documents, and a seek
table in the public seekable format (sizes and an XXH64 checksum per frame).
Ids are little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.packing import tokenizer_file
from cinelake.llm.storage import Workspace, documents, shuffle_width
from cinelake.llm.tokens import encoder

#: Uncompressed bytes after which a frame ends.
FRAME_BYTES = 1 << 18
#: Values of the seekable format: skippable frames, the end of the seek table, and its checksum flag.
INDEX_MAGIC, SEEK_MAGIC, FOOTER_MAGIC, CHECKSUMS = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1, 0x80
_INDEX = np.dtype([("doc_id", "<i8"), ("frame", "<u4"), ("offset", "<u8"), ("n_tokens", "<u8")])
END_ID = 0


def _filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") else (fs.LocalFileSystem(), uri)


def _checksum(raw: bytes) -> int:
    return xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF


def write_token_file(out, docs: Iterable[tuple[int, bytes]], frame_bytes: int = FRAME_BYTES) -> tuple[int, int]:
    """Write ``(doc_id, ids)`` to a binary stream; returns the numbers of documents and ids."""
    compress = zstandard.ZstdCompressor(level=3, write_content_size=True).compress
    seek, index, parts, size, tokens = [], [], [], 0, 0

    def end_frame() -> None:
        raw = b"".join(parts)
        packed = compress(raw)
        out.write(packed)
        seek.append(struct.pack("<III", len(packed), len(raw), _checksum(raw)))
        parts.clear()

    for doc_id, ids in docs:
        index.append((doc_id, len(seek), size, len(ids) // 4))
        parts.append(ids)
        size, tokens = size + len(ids), tokens + len(ids) // 4
        if size >= frame_bytes:
            end_frame()
            size = 0
    if parts:
        end_frame()
    table = compress(np.array(index, dtype=_INDEX).tobytes())
    out.write(struct.pack("<II", INDEX_MAGIC, len(table)) + table)
    footer = struct.pack("<IBI", len(seek), CHECKSUMS, FOOTER_MAGIC)
    out.write(struct.pack("<II", SEEK_MAGIC, 12 * len(seek) + 9) + b"".join(seek) + footer)
    return len(index), tokens


class TokenFile:
    """Reads single documents of a token file, one frame at a time."""

    def __init__(self, source):
        self._source = source
        source.seek(0, 2)
        end = source.tell()
        frames, flags, magic = struct.unpack("<IBI", self._read(end - 9, 9))
        if magic != FOOTER_MAGIC or flags != CHECKSUMS:
            raise ValueError("not a token file, or one that was cut short")
        entries = self._read(end - 9 - 12 * frames, 12 * frames)
        self._frames = np.frombuffer(entries, dtype="<u4").reshape(-1, 3)
        self._starts = np.concatenate([[0], np.cumsum(self._frames[:, 0], dtype=np.int64)])
        self._decompress = zstandard.ZstdDecompressor().decompress
        table = int(self._starts[-1])
        _, size = struct.unpack("<II", self._read(table, 8))
        self.index = np.frombuffer(self._decompress(self._read(table + 8, size)), dtype=_INDEX)
        self._open: tuple[int, bytes] = (-1, b"")

    def _read(self, at: int, size: int) -> bytes:
        self._source.seek(at)
        return self._source.read(size)

    def _frame(self, number: int) -> bytes:
        if self._open[0] != number:
            packed, _, checksum = self._frames[number]
            raw = self._decompress(self._read(int(self._starts[number]), int(packed)))
            if _checksum(raw) != checksum:
                raise ValueError(f"frame {number} is damaged")
            self._open = (number, raw)
        return self._open[1]

    def ids(self, at: int) -> bytes:
        """The ids of the document at a place of ``index``."""
        entry = self.index[at]
        start = int(entry["offset"])
        return self._frame(int(entry["frame"]))[start : start + 4 * int(entry["n_tokens"])]

    def find(self, doc_id: int) -> bytes:
        """The ids of a document by its id."""
        at = int(np.searchsorted(self.index["doc_id"], doc_id))
        if at == len(self.index) or self.index["doc_id"][at] != doc_id:
            raise KeyError(doc_id)
        return self.ids(at)


def _writer(folder: str, tokenizer: str, end_id: int, frame_bytes: int):
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, first = encoder(tokenizer).encode, []

        def rows() -> Iterator[tuple[int, bytes]]:
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    first[:] = first or [doc_id]
                    yield doc_id, encode(text.as_py() or "") + end

        docs = rows()
        if (head := next(docs, None)) is None:
            return
        target, root = _filesystem(folder)
        name = f"tokens-{uuid.uuid4().hex}.zst"  # a task that runs again writes a file of its own
        with target.open_output_stream(f"{root}/{name}", compression=None) as out:
            n_docs, n_tokens = write_token_file(out, (x for part in ([head], docs) for x in part), frame_bytes)
        yield pa.RecordBatch.from_pylist([{"first_id": first[0], "file": name, "n_docs": n_docs, "n_tokens": n_tokens}])

    return write


def write_token_files(docs: DataFrame, work: Workspace, tokenizer: str, end_id: int = END_ID, files: int | None = None, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Write all documents in ascending id order to files; returns their stored list.

    The list ``first_id, file, n_docs, n_tokens, start`` names the files of
    finished tasks only; ``start`` is the number of ids in the files before.
    Null texts count as empty.  Rows without an id are left out, since nothing
    could ask for them.  Repeated ids are written one by one.
    """
    target, root = _filesystem(work.path("files"))
    target.create_dir(root, recursive=True)
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    ordered = rows.repartitionByRange(files or shuffle_width(docs.sparkSession), "doc_id").sortWithinPartitions("doc_id")
    schema = "first_id bigint, file string, n_docs bigint, n_tokens bigint"
    listed = work.store(ordered.mapInArrow(_writer(work.path("files"), tokenizer, end_id, frame_bytes), schema), "list")
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    return listed.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _reader(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, root = _filesystem(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with source.open_input_file(f"{root}/{row['file']}") as opened:
                    tokens = TokenFile(opened)
                    counts = tokens.index["n_tokens"].astype(np.int64)
                    sums = np.fromiter((zlib.crc32(tokens.ids(i)) for i in range(len(counts))), np.int64, len(counts))
                starts = row["start"] + np.cumsum(counts) - counts
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (tokens.index["doc_id"], starts, counts, sums)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return read


def read_token_files(listed: DataFrame, work: Workspace) -> DataFrame:
    """One row per document, from the files: ``doc_id, start, n_tokens, ids_crc32``."""
    spread = listed.select("file", "start").repartition(shuffle_width(listed.sparkSession))
    return spread.mapInArrow(_reader(work.path("files")), "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    work = Workspace(spark, "tokens")
    return read_token_files(write_token_files(documents(spark, folder), work, tokenizer_file()), work)
