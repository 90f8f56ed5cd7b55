"""Packing tokenized documents into training sequences of a fixed length.

Every document becomes one or more pieces: one of at most ``capacity`` tokens
stays whole, a longer one is cut into full pieces after a first piece that
takes the rest. Pieces are then placed by the sum-of-squares rule: each goes
where the squared numbers of open sequences per remaining gap add up to the
least, which keeps no gap size crowded and so leaves few gaps unfilled.

Only piece lengths are shuffled, never texts or ids. They are dealt evenly over
groups of bounded size which are packed on their own; a group's unfilled
sequences are the only loss against packing everything at once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.encoding import wordwise_encoder
from podium.session import stored

# Pieces packed together by one task: enough that the few sequences left open
# at the end do not matter, few enough for any executor.
GROUP_PIECES = 50_000


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: the first one takes what full pieces leave over."""
    first = length % capacity or min(length, capacity)
    return [(0, first), *((start, capacity) for start in range(first, length, capacity))] if length else []


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, in the order given, by the sum-of-squares rule.

    Moving a sequence from gap g to gap g - s changes the sum of squares by
    2 * (n[g - s] - n[g]) + 2, and filling it by 1 - 2 * n[s]. Of equal changes
    the smallest gap wins. A sequence is opened only when no open one has room.
    """
    sequence = np.empty(len(lengths), np.int64)
    offset = np.empty(len(lengths), np.int64)
    open_count = np.zeros(capacity + 1, np.int64)
    open_ids: list[list[int]] = [[] for _ in range(capacity + 1)]
    opened = 0
    for i, size in enumerate(lengths.tolist()):
        gaps = open_count[size:capacity]
        change = np.where(gaps > 0, 2 * (open_count[: capacity - size] - gaps) + 2, np.iinfo(np.int64).max)
        if len(change) and gaps[0] > 0:
            change[0] = 1 - 2 * gaps[0]
        best = int(change.argmin()) if len(change) else -1
        if best >= 0 and gaps[best] > 0:
            gap = best + size
            bin_id = open_ids[gap].pop()
            open_count[gap] -= 1
        else:
            gap, bin_id, opened = capacity, opened, opened + 1
        sequence[i], offset[i] = bin_id, capacity - gap
        if gap > size:
            open_ids[gap - size].append(bin_id)
            open_count[gap - size] += 1
    return sequence, offset


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, add ``end_id``, and describe its pieces: number, start, length and checksum.

    ``nth`` numbers the pieces of a task, for dealing them out evenly. A null
    text counts as empty and is one piece that holds ``end_id`` alone.
    """
    end = int(end_id).to_bytes(4, "little")
    kind = docs.schema[id_col].dataType.simpleString()
    names = ["piece", "start", "length", "ids_crc32", "nth"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, nth = wordwise_encoder(tokenizer_file), 0
        for batch in batches:
            rows, of = [], []
            for i, text in enumerate(batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                for k, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                    rows.append((k, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]), nth))
                    of.append(i)
                    nth += 1
            columns = np.array(rows, np.int64).reshape(-1, len(names)).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(of, pa.int64())), pa.array(columns[0].astype(np.int32)),
                 *map(pa.array, columns[1:])], [id_col, *names])
        encoder.clear()  # other jobs may use this worker next, and need the memory of its words

    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long, nth long")


def pack(pieces: DataFrame, capacity: int, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add sequence_id and offset to rows that hold a ``length`` of at most ``capacity`` and an ``nth``.

    Sequences have no gaps and no overlaps. Longest pieces are placed first.
    ``pieces`` should be a stored table, as it is read twice.
    """
    groups = max(1, -(-pieces.count() // group_pieces))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("length", ascending=False, kind="stable")
        sequence, offset = place(rows["length"].to_numpy(), capacity)
        return rows.drop(columns="_group").assign(sequence_id=sequence * groups + int(key[0]), offset=offset)

    return (pieces.withColumn("_group", F.col("nth") % groups).groupBy("_group")
            .applyInPandas(run, f"{fields}, sequence_id long, offset long"))


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as the rule finds.

    One row per piece: ``id_col``, piece, start, length, ids_crc32, sequence_id
    and offset. Repeated rows are packed each on their own; an empty table
    gives no rows; columns other than the two named are left out.
    """
    pieces = stored(token_pieces(docs, tokenizer_file, capacity, end_id, id_col, text_col), "pieces")
    return pack(pieces, capacity).drop("nth")
