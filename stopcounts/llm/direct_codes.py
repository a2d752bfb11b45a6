"""Token files with direct access: any token can be read without decoding others.

Each id is cut into 8-bit chunks, lowest first.  Level 0 holds the first chunk
of every id, level 1 the second chunk of those that need one, and so on.  A
bitmap beside each level marks the ids that go on; the number of marks before
an id (its rank) is the id's place in the next level.  A directory with the
rank at every 512th bit keeps a lookup to one small count.

A file holds consecutive documents: a header, the documents' ids and starts,
then per level the chunks, the bitmap and the directory.
"""

from __future__ import annotations

import io
import struct
import uuid
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopcounts.config import fresh_path
from stopcounts.llm.storage import staged
from stopcounts.llm.tokens import encoder, tokenizer_file

MAGIC = b"DACTOK01"
RANK_BITS = 512
FILE_TOKENS = 4_000_000
END_ID = 1
NO_KEY = -(2**63)  # stands for a document without an id


def _open_folder(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system and plain path of a folder that all executors share."""
    if "://" in path or path.startswith("file:"):
        return pafs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
    return pafs.LocalFileSystem(), path


class _Level:
    def __init__(self, chunks: np.ndarray, bits: np.ndarray, ranks: np.ndarray):
        self.chunks, self.bits, self.ranks = chunks, bits, ranks

    @classmethod
    def of(cls, chunks: np.ndarray, goes_on: np.ndarray) -> _Level:
        bits = np.packbits(goes_on, bitorder="little")
        padded = np.zeros(-(-len(goes_on) // RANK_BITS) * RANK_BITS, dtype=bool)
        padded[:len(goes_on)] = goes_on
        marks = padded.reshape(-1, RANK_BITS).sum(axis=1)
        return cls(chunks, bits, np.concatenate([[0], np.cumsum(marks)]).astype("<u4"))

    def next_place(self, i: int) -> int | None:
        """Where the id at ``i`` goes on in the next level, if it does."""
        if not self.bits[i >> 3] >> (i & 7) & 1:
            return None
        block = i // RANK_BITS
        first = block * RANK_BITS >> 3
        before = np.unpackbits(self.bits[first:(i >> 3) + 1], bitorder="little")[:i - block * RANK_BITS]
        return int(self.ranks[block]) + int(before.sum())


class TokenFile:
    """Documents' token ids in direct-access form."""

    def __init__(self, keys: np.ndarray, starts: np.ndarray, levels: list[_Level]):
        self.keys, self.starts, self.levels = keys, starts, levels

    @classmethod
    def of(cls, keys, documents: list[np.ndarray]) -> TokenFile:
        ids = np.concatenate([np.empty(0, dtype="<u4"), *documents])
        starts = np.concatenate([[0], np.cumsum([len(x) for x in documents])]).astype("<i8")
        levels = []
        while True:
            rest = ids >> 8
            levels.append(_Level.of((ids & 255).astype(np.uint8), rest > 0))
            ids = rest[rest > 0]
            if not len(ids):
                return cls(np.array(keys, dtype="<i8"), starts, levels)

    def __getitem__(self, i: int) -> int:
        """The ``i``-th token of the file."""
        value, place = 0, i
        for k, level in enumerate(self.levels):
            value |= int(level.chunks[place]) << 8 * k
            place = level.next_place(place)
            if place is None:
                break
        return value

    def ids(self) -> np.ndarray:
        """All ids in order."""
        total = np.empty(0, dtype="<u4")
        for level in reversed(self.levels):
            value = level.chunks.astype("<u4")
            goes_on = np.unpackbits(level.bits, count=len(value), bitorder="little").astype(bool)
            value[goes_on] |= total << 8
            total = value
        return total

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        out.write(MAGIC + struct.pack("<qq", len(self.keys), len(self.levels)))
        out.write(self.keys.tobytes() + self.starts.tobytes())
        for level in self.levels:
            out.write(struct.pack("<q", len(level.chunks)))
            out.write(level.chunks.tobytes() + level.bits.tobytes() + level.ranks.tobytes())
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data) -> TokenFile:
        """Views on ``data`` (bytes or a memory map); nothing is decoded."""
        if bytes(data[:8]) != MAGIC:
            raise ValueError("not a token file")
        documents, levels = struct.unpack_from("<qq", data, 8)
        at = 24

        def take(kind: str, count: int) -> np.ndarray:
            nonlocal at
            part = np.frombuffer(data, dtype=kind, count=count, offset=at)
            at += part.nbytes
            return part

        keys, starts, found = take("<i8", documents), take("<i8", documents + 1), []
        for _ in range(levels):
            n = int(take("<i8", 1)[0])
            found.append(_Level(take("u1", n), take("u1", -(-n // 8)), take("<u4", -(-n // RANK_BITS) + 1)))
        return cls(keys, starts, found)


MANIFEST = "task int, file int, path string, documents long, tokens long"


def _write_files(batches, folder: str, tokenizer: str, end_id: int, file_tokens: int):
    """Write one task's documents, in order, as files under names of this attempt alone."""
    system, root = _open_folder(folder)
    encode = encoder(tokenizer).encode
    task, end = TaskContext.get().partitionId(), np.array([end_id], dtype="<u4").tobytes()
    keys, documents, held, number = [], [], 0, 0

    def flush():
        nonlocal keys, documents, held, number
        name = f"{root}/{task:06d}-{number:06d}-{uuid.uuid4().hex[:12]}.tokens"
        with system.open_output_stream(name) as out:
            out.write(TokenFile.of(keys, documents).to_bytes())
        row = pa.RecordBatch.from_pylist([{"task": task, "file": number, "path": name, "documents": len(keys), "tokens": held}],
                                         schema=pa.schema([("task", pa.int32()), ("file", pa.int32()), ("path", pa.string()),
                                                           ("documents", pa.int64()), ("tokens", pa.int64())]))
        keys, documents, held, number = [], [], 0, number + 1
        return row

    for batch in batches:
        for key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            ids = np.frombuffer(encode(text) + end, dtype="<u4")
            keys.append(NO_KEY if key is None else key)
            documents.append(ids)
            held += len(ids)
            if held >= file_tokens:
                yield flush()
    if keys:
        yield flush()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID, file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Encode every text and write the ids to files in ascending ``doc_id`` order.

    Returns the stored manifest: each file's place in the order, path, documents
    and tokens.  Only files that it lists count; an attempt that was lost may
    leave others.  A null text is empty, and a document without an id comes first.
    """
    system, root = _open_folder(folder)
    system.create_dir(root, recursive=True)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    written = ordered.mapInArrow(
        partial(_write_files, folder=folder, tokenizer=tokenizer, end_id=end_id, file_tokens=file_tokens), MANIFEST)
    return staged(written, "token-files")


def _read_files(batches, folder: str):
    system, _ = _open_folder(folder)
    for batch in batches:
        for path, first in zip(batch.column("path").to_pylist(), batch.column("first").to_pylist()):
            with system.open_input_stream(path) as source:
                file = TokenFile.from_bytes(source.read())
            ids, starts = file.ids(), file.starts
            yield pa.RecordBatch.from_arrays(
                [pa.array(file.keys, mask=file.keys == NO_KEY), pa.array(starts[:-1] + first), pa.array(np.diff(starts)),
                 pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts[:-1], starts[1:])], pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Per document: its place in the whole sequence of tokens, its length and the checksum of its ids."""
    placed = manifest.selectExpr("path", "coalesce(sum(tokens) OVER (ORDER BY task, file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS first")
    spread = placed.repartition(max(1, manifest.count()), "path")
    return spread.mapInArrow(partial(_read_files, folder=folder), "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the whole ``documents`` table as token files and list what the files hold."""
    target = fresh_path(spark, "token-data")
    manifest = write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), target, tokenizer_file("word_bpe_49k.json"))
    return read_token_files(manifest, target)
