"""Token files that can be read one document at a time.

A file holds independent zstandard frames of whole documents, each with its own
checksum, then the documents' ids and lengths, then a seek table. Both tables
are skippable frames, so plain zstandard tools still decompress the file to the
token ids. A reader loads the tables from the end of the file and decompresses
only the frames that hold the documents asked for.
"""

from __future__ import annotations

import re
import struct
import uuid
from typing import Iterable, Iterator, Optional

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from tracemill.llm.encoding import encoder

SKIPPABLE_DOCUMENTS, SKIPPABLE_SEEK_TABLE, SEEK_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
FRAME_BYTES = 1 << 17
_FOOTER = struct.Struct("<QIBI")
_FRAME = np.dtype([("compressed", "<u8"), ("plain", "<u8"), ("documents", "<u8")])
_DOCUMENT = np.dtype([("id", "<i8"), ("has_id", "u1"), ("tokens", "<u8")])

PART_SCHEMA = "part int, path string, width int, documents long, tokens long"
READ_SCHEMA = "doc_id long, start long, n_tokens long, tokens binary"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder; Hadoop's file:/x form is understood."""
    uri = re.sub(r"^file:/+", "/", uri)
    return (fs.LocalFileSystem(), uri) if uri.startswith("/") else fs.FileSystem.from_uri(uri)


class TokenFileWriter:
    """Writes documents' ids to an open binary stream, frame by frame."""

    def __init__(self, stream, frame_bytes: int = FRAME_BYTES):
        self.stream, self.frame_bytes = stream, frame_bytes
        self.compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self.waiting: list[bytes] = []
        self.waiting_bytes = 0
        self.frames: list[tuple[int, int, int]] = []
        self.documents: list[tuple[int, int, int]] = []

    def add(self, doc_id: Optional[int], ids: bytes, width: int) -> None:
        self.waiting.append(ids)
        self.waiting_bytes += len(ids)
        self.documents.append((doc_id or 0, doc_id is not None, len(ids) // width))
        if self.waiting_bytes >= self.frame_bytes:
            self._end_frame()

    def _end_frame(self) -> None:
        if self.waiting:
            packed = self.compressor.compress(b"".join(self.waiting))
            self.stream.write(packed)
            self.frames.append((len(packed), self.waiting_bytes, len(self.waiting)))
            self.waiting, self.waiting_bytes = [], 0

    def close(self) -> None:
        self._end_frame()
        listed = self.compressor.compress(np.array(self.documents, dtype=_DOCUMENT).tobytes())
        self.stream.write(struct.pack("<II", SKIPPABLE_DOCUMENTS, len(listed)) + listed)
        table = np.array(self.frames, dtype=_FRAME).tobytes()
        self.stream.write(struct.pack("<II", SKIPPABLE_SEEK_TABLE, len(table) + _FOOTER.size) + table)
        self.stream.write(_FOOTER.pack(len(listed), len(self.frames), 0, SEEK_MAGIC))
        self.stream.close()


def read_token_file(source, width: int, wanted: Optional[set[int]] = None) -> Iterator[tuple[Optional[int], int, bytes]]:
    """(doc_id, tokens before it in this file, its ids) of all documents or of those wanted.

    source is a seekable binary file. Frames without a wanted document are not
    read; a damaged frame raises zstandard.ZstdError.
    """
    size = source.size()
    source.seek(size - _FOOTER.size)
    listed, n_frames, _, magic = _FOOTER.unpack(source.read(_FOOTER.size))
    if magic != SEEK_MAGIC:
        raise ValueError("not a complete token file")
    table_at = size - _FOOTER.size - n_frames * _FRAME.itemsize
    source.seek(table_at)
    frames = np.frombuffer(source.read(n_frames * _FRAME.itemsize), dtype=_FRAME)
    source.seek(table_at - 8 - listed)
    plain = zstandard.ZstdDecompressor()
    documents = np.frombuffer(plain.decompress(source.read(listed)), dtype=_DOCUMENT)
    place, first, before = 0, 0, 0
    for frame in frames:
        own = documents[first : first + int(frame["documents"])]
        if wanted is None or any(d["has_id"] and int(d["id"]) in wanted for d in own):
            source.seek(place)
            ids, at = plain.decompress(source.read(int(frame["compressed"])), max_output_size=int(frame["plain"])), 0
            for doc_id, has_id, tokens in own.tolist():
                if wanted is None or has_id and doc_id in wanted:
                    yield doc_id if has_id else None, before + at // width, ids[at : at + tokens * width]
                at += tokens * width
        before += int(own["tokens"].sum())
        place += int(frame["compressed"])
        first += len(own)


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 0) -> DataFrame:
    """Encodes every whole text and writes token files in ascending doc_id order.

    docs needs doc_id and text; a null or empty text gives end_id alone, and a
    null doc_id sorts first. Every document ends with end_id. The list of files,
    in order and with the number of tokens before each, is written as Parquet to
    folder/parts and returned. A task that runs again writes a new file; only
    files of finished tasks are listed. The folder must be one that pyarrow.fs
    reaches (local or shared disk, hdfs, s3, gs).
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path)
        width, end = encode.dtype.itemsize, np.array([end_id], dtype=encode.dtype).tobytes()
        part, out, path = TaskContext.get().partitionId(), None, ""
        for batch in batches:
            if batch.num_rows and out is None:
                store, at = open_folder(folder)
                store.create_dir(at, recursive=True)
                path = f"part-{part:06d}-{uuid.uuid4().hex}.tok.zst"
                out = TokenFileWriter(store.open_output_stream(f"{at}/{path}", compression=None))
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                out.add(doc_id, encode.encode(text.as_py() or "") + end, width)
        if out is not None:
            out.close()
            tokens = sum(d[2] for d in out.documents)
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "path": [path], "width": pa.array([width], pa.int32()), "documents": [len(out.documents)], "tokens": [tokens]})

    spark = docs.sparkSession
    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    # One small row for each task that wrote a file.
    parts = sorted(ordered.mapInArrow(write, PART_SCHEMA).collect())
    before, rows = 0, []
    for p in parts:
        rows.append((p.part, p.path, p.width, p.documents, p.tokens, before))
        before += p.tokens
    listed = spark.createDataFrame(rows, PART_SCHEMA + ", start long")
    listed.coalesce(1).write.mode("overwrite").parquet(f"{folder}/parts")
    return read_parts(spark, folder)


def read_parts(spark: SparkSession, folder: str) -> DataFrame:
    """The list of a folder's token files."""
    return spark.read.schema(PART_SCHEMA + ", start long").parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str, doc_ids: Optional[Iterable[int]] = None) -> DataFrame:
    """Documents read back from token files, all or those with the given ids.

    Returns doc_id, start (tokens of all documents before it), n_tokens and
    tokens (the ids as little-endian unsigned 32-bit integers, the end id
    included).
    """
    wanted = None if doc_ids is None else set(doc_ids)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, at = open_folder(folder)
        for file in (row for batch in batches for row in batch.to_pylist()):
            rows, held = [], 0
            with store.open_input_file(f"{at}/{file['path']}") as source:
                for doc_id, start, ids in read_token_file(source, file["width"], wanted):
                    rows.append((doc_id, file["start"] + start, len(ids) // file["width"], np.frombuffer(ids, dtype=f"<u{file['width']}").astype("<u4").tobytes()))
                    held += len(rows[-1][3])
                    if held > 1 << 23:
                        yield _batch(rows)
                        rows, held = [], 0
            yield _batch(rows)

    parts = read_parts(spark, folder)
    return parts.repartition(max(1, spark.sparkContext.defaultParallelism * 4), "path").mapInArrow(read, READ_SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    doc_id, start, n_tokens, tokens = zip(*rows) if rows else ((), (), (), ())
    return pa.RecordBatch.from_arrays([pa.array(doc_id, pa.int64()), pa.array(start, pa.int64()), pa.array(n_tokens, pa.int64()), pa.array(tokens, pa.binary())], ["doc_id", "start", "n_tokens", "tokens"])
