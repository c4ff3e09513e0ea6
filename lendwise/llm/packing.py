"""Packing of tokenised documents into training sequences of several lengths.

Each task packs its own documents in one pass, so nothing is shuffled and memory is
bounded by the pieces that wait for a place.  A document gives as many sequences of
the longest window as it fills; the rest of it is routed to the shortest window that
holds it.  A window starts with the longest piece routed to it, then takes the longest
waiting pieces that fit, and closes its last gap with the front of another piece, so
every sequence is full.  Only the last tokens of a task are left over: they go to
sequences whose lengths are falling powers of two, which need no padding either.
Sequences of one window are dealt to steps of equal token counts so that their
attention costs are alike.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from lendwise.llm import buffers
from lendwise.llm.bytepair import WordEncoder, encoder
from lendwise.llm.corpus import read, tokenizer_file

SCHEMA = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, window long, step_id long"


class Packer:
    """Packs the pieces of one task.

    ``windows`` are powers of two, longest first.  A piece is (length, order of
    arrival, start in its document, document, ids); ``waiting`` pieces at most stay open.
    """

    def __init__(self, windows: tuple[int, ...], first_id: int, step_tokens: int, waiting: int = 2000):
        self.windows, self.next_id, self.step_tokens, self.most = windows, first_id, step_tokens, waiting
        self.next_step = first_id
        self.pools: dict[int, list] = {w: [] for w in windows}
        self.closed: dict[int, list] = {}
        self.arrived = 0
        self.rows: list[tuple] = []

    def add(self, document: tuple, ids: np.ndarray) -> None:
        longest, at = self.windows[0], 0
        while len(ids) - at >= longest:
            self.close([(longest, 0, at, document, ids[at:at + longest])])
            at += longest
        if at < len(ids):
            self.wait(at, document, ids[at:])
        while sum(map(len, self.pools.values())) > self.most:
            self.fill()

    def wait(self, start: int, document: tuple, ids: np.ndarray) -> None:
        window = min(w for w in self.windows if w >= len(ids))
        self.arrived += 1
        insort(self.pools[window], (len(ids), self.arrived, start, document, ids), key=lambda p: p[:2])

    def fill(self) -> None:
        """Close one sequence of the longest window that has a piece waiting."""
        window = next(w for w in self.windows if self.pools[w])
        pieces, gap = [], window
        while gap:
            piece = self.fitting(gap) or self.cut(gap)
            if piece is None:
                return self.leave(pieces)
            pieces.append(piece)
            gap -= piece[0]
        self.close(pieces)

    def fitting(self, gap: int) -> tuple | None:
        for window in self.windows:
            pool = self.pools[window]
            at = bisect_right(pool, gap, key=lambda p: p[0])
            if at:
                return pool.pop(at - 1)
        return None

    def cut(self, gap: int) -> tuple | None:
        pool = next((self.pools[w] for w in reversed(self.windows) if self.pools[w]), None)
        if pool is None:
            return None
        _, order, start, document, ids = pool.pop()
        self.wait(start + gap, document, ids[gap:])
        return gap, order, start, document, ids[:gap]

    def leave(self, pieces: list[tuple]) -> None:
        """Close what is left as sequences whose lengths are falling powers of two."""
        while pieces:
            room = 1 << (sum(p[0] for p in pieces).bit_length() - 1)
            taken = []
            while room:
                length, order, start, document, ids = pieces.pop(0)
                if length > room:
                    pieces.insert(0, (length - room, order, start + room, document, ids[room:]))
                    length, ids = room, ids[:room]
                taken.append((length, order, start, document, ids))
                room -= length
            self.close(taken)

    def close(self, pieces: list[tuple]) -> None:
        window, offset, rows = sum(p[0] for p in pieces), 0, []
        for length, _, start, (doc_id, tokens), ids in pieces:
            rows.append((doc_id, start, length, zlib.crc32(ids.tobytes()), tokens, self.next_id, offset, window))
            offset += length
        self.next_id += 1
        closed = self.closed.setdefault(window, [])
        closed.append((sum(p[0] ** 2 for p in pieces), rows))
        if len(closed) >= 8 * max(1, self.step_tokens // window):
            self.deal(window)

    def deal(self, window: int) -> None:
        """Give the closed sequences of a window to steps, costly ones to and fro."""
        closed = sorted(self.closed.pop(window), key=lambda c: (-c[0], c[1][0][5]))
        steps = -(-len(closed) // max(1, self.step_tokens // window))
        for k, (_, rows) in enumerate(closed):
            lap, place = divmod(k, steps)
            step = self.next_step + (place if lap % 2 == 0 else steps - 1 - place)
            self.rows += [(*row, step) for row in rows]
        self.next_step += steps

    def finish(self) -> None:
        while any(self.pools.values()):
            self.fill()
        for window in list(self.closed):
            self.deal(window)


def pack(documents: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", end_id: int = 2,
         windows: tuple[int, ...] = (4096, 2048, 1024, 512), step_tokens: int = 1 << 17) -> DataFrame:
    """One row for each piece of a document, with its place in a sequence and a step.

    A null or empty text is the end id alone.  ``vocabulary`` is the path of a word-level
    vocabulary file that every executor can read.  Sequence and step ids hold the number
    of the task's partition, so a task that runs again gives the same ids.  An empty table
    gives no rows; columns other than ``key`` and ``text`` are not carried along.
    """
    rows = documents.select(key, text)
    schema = f"`{key}` {rows.schema[key].dataType.simpleString()}, {SCHEMA}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(WordEncoder, vocabulary)
        packer = Packer(windows, TaskContext.get().partitionId() << 36, step_tokens)
        end = np.array([end_id], "<i4")
        kind = None

        def made() -> pa.RecordBatch:
            columns = list(zip(*packer.rows, strict=True))
            packer.rows = []
            names = [key, *(x.split()[0] for x in SCHEMA.split(", "))]
            return pa.RecordBatch.from_arrays([pa.array(c, kind if i == 0 else pa.int64()) for i, c in enumerate(columns)], names=names)

        for batch in buffers.slices(batches, text):
            kind = batch.schema.field(0).type
            ids = own.encode(x or "" for x in batch.column(1).to_pylist())
            for doc_id, found in zip(batch.column(0).to_pylist(), ids, strict=True):
                packer.add((doc_id, len(found) + 1), np.concatenate([found, end]))
            if packer.rows:
                yield made()
        packer.finish()
        if packer.rows:
            yield made()

    return rows.mapInArrow(run, schema)


def packed_documents(spark, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Every piece of every document with its place in the training sequences."""
    return pack(read(spark, folder, "documents"), vocabulary or tokenizer_file("word_bpe_49k.json"))
