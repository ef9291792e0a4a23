"""Token ids of a corpus as equal-length sequences in Arrow files.

Each file is an Arrow stream file whose record batches hold fixed-size lists: ``ids``, ``mask`` (true for
a token, false for padding after the file's last one) and ``ends`` (true for a document's last
token). All batches but the last have the same number of sequences, so sequence ``i`` is found by
division, and a memory-mapped file gives it without a copy. A second file lists the documents."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldkit.llm.scratch import saved
from fieldkit.llm.tokens import shared_encoder, tokenizer_json
from fieldkit.llm.words import slices
from fieldkit.session import scratch_path
from fieldkit.sources.tables import load

LENGTH = 2048
BATCH = 128


def _fixed(values: np.ndarray, length: int) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(values), length)


class SequenceWriter:
    """Writes ids as they come; keeps no more than one batch of sequences."""

    def __init__(self, sink, length: int = LENGTH, batch: int = BATCH, wide: bool = False) -> None:
        self.length, self.size, self.kind = length, length * batch, np.uint32 if wide else np.uint16
        self.schema = pa.schema([(n, pa.list_(t, length)) for n, t in (
            ("ids", pa.from_numpy_dtype(self.kind)), ("mask", pa.bool_()), ("ends", pa.bool_()))])
        self.writer = pa.ipc.new_file(sink, self.schema)
        self.ids, self.ends = np.zeros(0, self.kind), np.zeros(0, bool)

    def add(self, ids: np.ndarray, ends: np.ndarray) -> None:
        self.ids, self.ends = np.concatenate([self.ids, ids.astype(self.kind)]), np.concatenate([self.ends, ends])
        while len(self.ids) >= self.size:
            self._write(self.size)

    def _write(self, n: int) -> None:
        ids, ends = self.ids[:n], self.ends[:n]
        pad = -n % self.length
        columns = np.pad(ids, (0, pad)), np.arange(n + pad) < n, np.pad(ends, (0, pad))
        self.writer.write_batch(pa.record_batch([_fixed(c, self.length) for c in columns], schema=self.schema))
        self.ids, self.ends = self.ids[n:], self.ends[n:]

    def close(self) -> None:
        if len(self.ids):
            self._write(len(self.ids))
        self.writer.close()


class SequenceFile:
    """Random access to the sequences of one file."""

    def __init__(self, path: str) -> None:
        system, local = fs.FileSystem.from_uri(path)
        source = pa.memory_map(local) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(local)
        self.reader = pa.ipc.open_file(source)
        self.batch = self.reader.get_batch(0).num_rows if self.reader.num_record_batches else 1

    def sequence(self, i: int) -> tuple[np.ndarray, pa.Array]:
        """Ids of sequence ``i`` as a view of the file, and its mask."""
        rows = self.reader.get_batch(i // self.batch)
        return rows["ids"][i % self.batch].values.to_numpy(), rows["mask"][i % self.batch].values

    def documents(self) -> Iterator[tuple[int, int]]:
        """Number of ids, and the crc32 of all ids as little-endian 32-bit integers, document by document."""
        count = crc = 0
        for k in range(self.reader.num_record_batches):
            rows = self.reader.get_batch(k)
            ids, mask, ends = (rows[n].flatten().to_numpy(zero_copy_only=False) for n in ("ids", "mask", "ends"))
            raw, at = memoryview(ids[mask].astype("<u4").tobytes()), 0
            for end in np.flatnonzero(ends).tolist():
                yield count + end + 1 - at, zlib.crc32(raw[4 * at:4 * (end + 1)], crc)
                at, count, crc = end + 1, 0, 0
            count, crc = count + len(raw) // 4 - at, zlib.crc32(raw[4 * at:], crc)


def write_sequences(docs: DataFrame, folder: str, tokenizer: str, end: int = 0, length: int = LENGTH) -> DataFrame:
    """Write ``docs`` (``doc_id``, ``text``) in ascending id order; returns one row per file.

    Its columns are ``file`` (order of the files), ``path``, ``documents`` and ``tokens``. Every task attempt
    writes files of its own, and only those in the returned table count, so a task that is
    repeated after a lost executor does no harm. Null texts are empty; null ids come first."""
    kind = pa.int64() if docs.schema["doc_id"].dataType.typeName() in ("long", "bigint") else None

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, encoder, writer, documents, tokens = TaskContext.get().partitionId(), None, None, 0, 0
        path = f"{folder}/part-{part:05d}-{uuid.uuid4().hex}.arrow"
        for batch in batches:
            for rows in slices(batch, "text"):
                if writer is None:
                    system, local = fs.FileSystem.from_uri(path)
                    system.create_dir(local.rsplit("/", 1)[0], recursive=True)
                    encoder = shared_encoder(tokenizer, end)
                    sink, index_sink = system.open_output_stream(local), system.open_output_stream(local + ".docs")
                    writer = SequenceWriter(sink, length, wide=encoder.tokenizer.get_vocab_size() > 1 << 16)
                    index = pa.ipc.new_file(index_sink, pa.schema([("doc_id", kind or rows["doc_id"].type)]))
                ids, starts = encoder(rows["text"].to_pylist())
                ends = np.zeros(len(ids), bool)
                ends[starts[1:] - 1] = True
                writer.add(ids, ends)
                index.write_batch(pa.record_batch([rows["doc_id"]], names=["doc_id"]))
                documents, tokens = documents + rows.num_rows, tokens + len(ids)
        if writer is not None:
            for x in (writer, sink, index, index_sink):
                x.close()
            yield pa.RecordBatch.from_pydict({"file": [part], "path": [path], "documents": [documents], "tokens": [tokens]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return saved(ordered.mapInArrow(write, "file long, path string, documents long, tokens long"), "files")


def read_documents(files: DataFrame, id_type: str = "long") -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document in the listed files."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                system, local = fs.FileSystem.from_uri(path)
                index = pa.ipc.open_file(system.open_input_file(local + ".docs"))
                documents = SequenceFile(path).documents()
                for k in range(index.num_record_batches):
                    ids = index.get_batch(k)["doc_id"]
                    found = [next(documents) for _ in range(len(ids))]
                    sizes = np.array([n for n, _ in found], np.int64)
                    ends = start + np.cumsum(sizes)
                    yield pa.RecordBatch.from_arrays(
                        [ids, pa.array(ends - sizes), pa.array(sizes), pa.array([c for _, c in found], pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"])
                    start = int(ends[-1]) if len(ends) else start

    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one small row per file
    placed = files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    return placed.repartition(max(1, files.count())).select("path", "start").mapInArrow(
        read, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")


def token_files(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token sequences and return what the files hold of each."""
    docs = load(spark, tables, "documents", ["doc_id", "text"])
    files = write_sequences(docs, scratch_path(spark, "sequences"), tokenizer_json("byte_bpe_50k.json", tokenizers))
    return read_documents(files, docs.schema["doc_id"].dataType.simpleString())
