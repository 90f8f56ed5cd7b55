"""Token-id files in shuffled byte planes.

A file row is a chunk of whole documents in ascending id order. Its token ids
are cut into blocks of a fixed size; each block is transposed into byte planes
(all lowest bytes, then all second bytes, and so on) and every plane is
compressed with zstandard by itself, since the high bytes are mostly alike. The
chunk index beside the data names the documents, their token counts and the
compressed size of every plane, so any chunk is read without the others.

Chunks are rows of a Parquet table: any store that Spark writes to can hold
them, and a lost executor leaves no half-written file behind.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.llm.encoding import wordwise_encoder

BLOCK_IDS = 1 << 16
# A chunk is closed once it holds this many ids; a longer document has one alone.
CHUNK_IDS = 1 << 18
ID_BYTES = 4


def shuffle_planes(ids: bytes, block_ids: int = BLOCK_IDS) -> tuple[list[int], bytes]:
    """Compressed size of each plane, block after block, and the compressed planes in a row."""
    compress = zstandard.ZstdCompressor(level=1).compress
    cells = np.frombuffer(ids, np.uint8).reshape(-1, ID_BYTES)
    planes = [compress(plane.tobytes()) for at in range(0, len(cells), block_ids)
              for plane in cells[at:at + block_ids].T]
    return [len(p) for p in planes], b"".join(planes)


def restore_planes(sizes: list[int], data: bytes) -> bytes:
    """The ids that ``shuffle_planes`` was given, as little-endian unsigned 32-bit integers."""
    decompress, view, at, blocks = zstandard.ZstdDecompressor().decompress, memoryview(data), 0, []
    for k in range(0, len(sizes), ID_BYTES):
        planes = []
        for size in sizes[k:k + ID_BYTES]:
            planes.append(np.frombuffer(decompress(view[at:at + size]), np.uint8))
            at += size
        blocks.append(np.stack(planes, axis=1).tobytes())
    return b"".join(blocks)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, add ``end_id``, and write the ids to ``path`` in ascending ``id_col`` order.

    Null ids come first and equal ids are ordered by text. A null text counts
    as empty and holds ``end_id`` alone. Other columns are left out.
    """
    end = int(end_id).to_bytes(ID_BYTES, "little")
    kind = docs.schema[id_col].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = wordwise_encoder(tokenizer_file), TaskContext.get().partitionId()
        names, ids, start = [], [], 0

        def chunk() -> pa.RecordBatch:
            nonlocal start
            sizes, data = shuffle_planes(b"".join(ids))
            counts = [len(x) // ID_BYTES for x in ids]
            out = pa.RecordBatch.from_pylist([{
                "part": part, "start": start, "n_ids": sum(counts), "ids": names, "n_tokens": counts,
                "plane_sizes": sizes, "planes": data}], schema=schema)
            start += sum(counts)
            return out

        schema, held = None, 0
        for batch in batches:
            schema = schema or pa.schema([
                ("part", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()),
                ("ids", pa.list_(batch.schema.field(0).type)), ("n_tokens", pa.list_(pa.int64())),
                ("plane_sizes", pa.list_(pa.int32())), ("planes", pa.binary())])
            for name, text in zip(batch.column(0), batch.column(1)):
                names.append(name.as_py())
                ids.append(encoder.encode(text.as_py() or "") + end)
                held += len(ids[-1]) // ID_BYTES
                if held >= CHUNK_IDS:
                    yield chunk()
                    names, ids, held = [], [], 0
        if ids:
            yield chunk()

    (docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col, text_col)
     .mapInArrow(run, f"part int, start long, n_ids long, ids array<{kind.simpleString()}>, n_tokens array<long>, "
                      "plane_sizes array<int>, planes binary")
     .write.option("compression", "uncompressed").parquet(path))


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """One row per document of the files: its id, start among all ids, n_tokens and ids_crc32.

    The parts' totals, one number for each written part, place every part
    among all ids.
    """
    chunks = spark.read.parquet(path)
    kind = chunks.schema["ids"].dataType.elementType.simpleString()
    before = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = (chunks.groupBy("part").agg(F.sum("n_ids").alias("total"))
             .select("part", F.coalesce(before, F.lit(0)).alias("base")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part, start, ids, counts, sizes, data = (c[i] for c in batch.columns)
                raw = memoryview(restore_planes(sizes.as_py(), data.as_buffer()))
                counts = np.array(counts.as_py(), np.int64)
                ends = np.cumsum(counts)
                sums = [zlib.crc32(raw[ID_BYTES * a:ID_BYTES * b]) for a, b in zip(ends - counts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.as_py()] * len(sums), pa.int32()), ids.values,
                     pa.array(start.as_py() + ends - counts), pa.array(counts), pa.array(sums, pa.int64())],
                    ["part", id_col, "start", "n_tokens", "ids_crc32"])

    found = chunks.select("part", "start", "ids", "n_tokens", "plane_sizes", "planes").mapInArrow(
        run, f"part int, `{id_col}` {kind}, start long, n_tokens long, ids_crc32 long")
    return found.join(F.broadcast(parts), "part").select(
        id_col, (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
