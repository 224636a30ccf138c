"""Token files: independent zstandard frames with a seek table at the end.

A file holds documents in key order:

* one frame for each document, its ids as little-endian unsigned 32-bit integers;
* an index frame: an Arrow stream of the documents' keys;
* the seek table of the public seekable zstandard format, with the compressed
  size, the plain size and a checksum of every frame.

Every frame also carries zstandard's own checksum. A reader takes the seek
table and the index, then decompresses the documents it wants and no others.
Plain zstandard tools can decompress the files too.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from loopline.llm.batches import limit_batches, sliced
from loopline.llm.bpe import TextEncoder, WordPieces, binary_ids, byte_alphabet

# Compressed bytes fetched, and tokens handed on, at a time.
READ_BYTES = 4_000_000
_SEEK_TABLE, _SEEKABLE, _CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
_MANIFEST = "part int, file string, documents long, tokens long"


@lru_cache(maxsize=2)
def library_encoder(tokenizer_json: str) -> TextEncoder:
    """Encoder whose words go through the tokenizers library's own BPE model."""
    model = Tokenizer.from_str(tokenizer_json).model
    table = dict(enumerate(byte_alphabet()))

    def encode_words(words: list[str]) -> list[bytes]:
        out = []
        for word in words:
            shown = word if word.isascii() and word.isalnum() else word.encode().decode("latin-1").translate(table)
            ids = [t.id for t in model.tokenize(shown)]
            out.append(struct.pack(f"<{len(ids)}I", *ids))
        return out

    return TextEncoder(WordPieces(tokenizer_json), encode_words)


def file_system(folder: str) -> tuple[FileSystem, str]:
    """File system and path of a local or remote folder."""
    if folder.startswith("file:/"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(folder)


class FrameWriter:
    """Writes one token file to an open stream."""

    def __init__(self, stream: pa.NativeFile) -> None:
        self.stream, self.table = stream, []
        self.compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self.keys: list[pa.Array] = []
        self.tokens = 0

    def frame(self, data: bytes | memoryview) -> None:
        packed = self.compressor.compress(data)
        self.stream.write(packed)
        self.table.append(struct.pack("<III", len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def add(self, keys: pa.Array, tokens: np.ndarray, starts: np.ndarray) -> None:
        """Add documents; ``starts`` has one more entry than there are keys."""
        data = memoryview(tokens.astype("<u4").tobytes())
        edges = (4 * starts).tolist()
        for lo, hi in zip(edges, edges[1:], strict=False):
            self.frame(data[lo:hi])
        self.keys.append(keys)
        self.tokens += int(starts[-1] - starts[0])

    def close(self) -> tuple[int, int]:
        """Write index and seek table; documents and tokens of the file."""
        documents = len(self.table)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, pa.schema([("key", self.keys[0].type)])) as out:
            for keys in self.keys:
                out.write_batch(pa.RecordBatch.from_arrays([keys], names=["key"]))
        self.frame(sink.getvalue().to_pybytes())
        body = b"".join(self.table) + struct.pack("<IBI", len(self.table), _CHECKSUMS, _SEEKABLE)
        self.stream.write(struct.pack("<II", _SEEK_TABLE, len(body)) + body)
        return documents, self.tokens


class FrameReader:
    """Random access to the documents of one token file."""

    def __init__(self, file: pa.NativeFile) -> None:
        self.file = file
        self.decompressor = zstandard.ZstdDecompressor()
        size = file.size()
        count, _, magic = struct.unpack("<IBI", self.read(size - 9, 9))
        if magic != _SEEKABLE:
            raise ValueError("not a token file: no seek table at its end")
        table = np.frombuffer(self.read(size - 9 - 12 * count, 12 * count), "<u4").reshape(count, 3)
        self.packed, self.plain, self.checksums = table.astype(np.int64).T
        self.at = np.cumsum(self.packed) - self.packed
        index = self.frame(count - 1, self.read(self.at[-1], self.packed[-1]))
        self.keys = pa.ipc.open_stream(index).read_all()["key"].combine_chunks()

    def read(self, at: int, size: int) -> bytes:
        self.file.seek(int(at))
        return self.file.read(int(size))

    def frame(self, i: int, packed: bytes | memoryview) -> bytes:
        """Content of frame ``i`` from its compressed bytes."""
        data = self.decompressor.decompress(packed, max_output_size=int(self.plain[i]))
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self.checksums[i]:
            raise ValueError(f"frame {i} does not match its checksum")
        return data

    def documents(self, wanted: Iterable[object] | None = None) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
        """Keys, tokens, their starts, and tokens before each document in the file, several documents at a time.

        With ``wanted`` keys, only their frames are read and decompressed.
        """
        sizes = self.plain[:-1] // 4
        before = np.cumsum(sizes) - sizes
        hit = np.ones(len(sizes), bool) if wanted is None else np.asarray(pc.is_in(self.keys, pa.array(list(wanted), self.keys.type)))
        rows = np.flatnonzero(hit)
        # Neighbouring frames are fetched together, up to READ_BYTES of tokens.
        part = np.cumsum(self.plain[rows]) // READ_BYTES
        for run in np.split(rows, np.flatnonzero((np.diff(rows) > 1) | (np.diff(part) > 0)) + 1):
            if not len(run):
                continue
            first, last = run[0], run[-1]
            packed = memoryview(self.read(self.at[first], self.at[last] + self.packed[last] - self.at[first]))
            edges = (self.at[first : last + 2] - self.at[first]).tolist()
            data = b"".join(self.frame(i, packed[lo:hi]) for i, lo, hi in zip(run.tolist(), edges, edges[1:], strict=False))
            starts = np.concatenate([[0], np.cumsum(sizes[run])])
            yield self.keys.take(pa.array(run)), np.frombuffer(data, "<u4"), starts, before[run]


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, key: str = "doc_id", text: str = "text", end_id: int = 1) -> None:
    """Write each text's token ids and ``end_id``, in ascending order of ``key``.

    ``folder`` must be one that all executors reach. Each task writes one file
    under a name of its own; ``manifest`` lists those of tasks that finished, so
    files left by lost executors are never read. Null keys come first, rows with
    equal keys follow each other, and a null or empty text has only the end id.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    limit_batches(docs.sparkSession)
    ordered = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    ordered = ordered.repartitionByRange("key").sortWithinPartitions("key")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer = library_encoder(spec.value), None
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}.zst"
        for piece in sliced(batches, 1):
            if writer is None:
                fs, path = file_system(folder)
                fs.create_dir(path, recursive=True)
                writer = FrameWriter(fs.open_output_stream(f"{path}/{name}", compression=None))
            tokens, starts = encoder(piece.column(1))
            ended = np.insert(tokens, starts[1:], end_id)
            writer.add(piece.column(0), ended, starts + np.arange(len(starts)))
        if writer is not None:
            documents, tokens = writer.close()
            writer.stream.close()
            row = {"part": part, "file": name, "documents": documents, "tokens": tokens}
            yield pa.RecordBatch.from_pylist([row], schema=pa.schema([("part", pa.int32()), ("file", pa.string()), ("documents", pa.int64()), ("tokens", pa.int64())]))

    ordered.mapInArrow(write, _MANIFEST).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str, key: StructField, wanted: list[object] | None = None) -> DataFrame:
    """Documents of a folder of token files: key, ``start`` (ids before it) and ``ids`` (binary).

    ``key`` names and types the key column. With ``wanted`` keys only their
    documents are decompressed.
    """
    manifest = spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest")
    # One row for each file: a running total over them is small whatever the data.
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = manifest.select("file", F.coalesce(before, F.lit(0)).alias("before"))
    schema = StructType([key, StructField("start", LongType())]).add("ids", "binary")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = file_system(folder)
        for row in (r for b in batches for r in b.to_pylist()):
            with fs.open_input_file(f"{path}/{row['file']}") as file:
                for keys, tokens, starts, earlier in FrameReader(file).documents(wanted):
                    columns = [keys, pa.array(earlier + row["before"]), binary_ids(tokens, starts)]
                    yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return files.repartition(spark.sparkContext.defaultParallelism * 4, "file").mapInArrow(read, schema)
