"""Groups of spelling variants, found through pivotal bigrams.

Two words are near if one inserted, deleted or replaced character turns one into the
other.  Bigrams are ordered from rare to common.  Each word has a prefix, its three
rarest bigrams, and in it two pivots that do not overlap, chosen so that they are as
rare as possible.  One edit spoils at most one of the pivots, so of two near words, one
has a pivot that lies in the other's prefix, at the same distance from the start or from
the end.  On that side of the bigram both words are equal, and of the text on its other
side one half is equal too; pivots and prefixes are joined by all of this, which keeps
bigrams that very many words share from pairing them all.  Every pair found is verified.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm import buffers
from lendwise.llm.corpus import read
from lendwise.session import checkpointed

#: Bigrams are counted by a hash with so many values, which bounds what every task holds.
GRAMS = 1 << 16
#: Different words that a task counts before it passes them on.
HELD = 1 << 20
#: Words longer than this many bytes get their checksums one by one.
LONG = 48

_byte = np.arange(256, dtype=np.uint32)
_table = _byte.copy()
for _ in range(8):
    _table = np.where(_table & 1, (_table >> 1) ^ np.uint32(0xEDB88320), _table >> 1)


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray) -> np.ndarray:
    """CRC-32 of every span of ``data``, each carrying on from the checksum ``before`` it."""
    out = before.astype(np.uint32) ^ np.uint32(0xFFFFFFFF)
    sizes = ends - starts
    order = np.argsort(-np.where(sizes > LONG, 0, sizes), kind="stable")
    at, left, state = starts[order], np.where(sizes > LONG, 0, sizes)[order], out[order]
    for i in range(int(left[0]) if len(left) else 0):
        n = int(np.searchsorted(-left, -i, "left"))
        state[:n] = _table[(state[:n] ^ data[at[:n] + i]) & np.uint32(255)] ^ (state[:n] >> np.uint32(8))
    out[order] = state
    out ^= np.uint32(0xFFFFFFFF)
    for i in np.flatnonzero(sizes > LONG).tolist():
        out[i] = zlib.crc32(data[starts[i]:ends[i]], int(before[i]))
    return out


def spelled(batch: pa.RecordBatch, every: int, least: int) -> pa.Array:
    """All words of at least ``least`` characters in the texts of ``doc_id, text`` rows.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF, of which only A-Z are lower-cased.  Let
    ``h`` be the checksum of ``<doc_id>:<word>``; if ``every`` divides it, the word has lost
    its character number ``h`` modulo its length: one misspelling in about ``every`` words.
    """
    data, offsets = buffers.texts(batch)
    data = buffers.LOWER[data]
    lead = data == 0xC3                                   # starts the two bytes of U+00C0 to U+00FF
    letter = ((data >= 0x61) & (data <= 0x7A)) | lead
    letter[1:] |= lead[:-1]
    starts, ends = buffers.word_bounds(np.where(letter, data, 0x20).astype(np.uint8), offsets)
    first = np.concatenate([[0], np.cumsum(letter & ~np.r_[False, lead[:-1]])])   # characters before each byte
    size = first[ends] - first[starts]
    known = [zlib.crc32(f"{'' if i is None else i}:".encode()) for i in batch.column(0).to_pylist()]
    before = np.repeat(np.array(known, np.uint32), np.diff(np.searchsorted(starts, offsets)))
    h = checksums(data, starts, ends, before)
    hit = np.flatnonzero(h % every == 0)
    places = np.flatnonzero(letter & ~np.r_[False, lead[:-1]])
    lost = places[first[starts[hit]] + h[hit] % size[hit]]
    letter[lost] = False
    letter[lost[lead[lost]] + 1] = False
    size[hit] -= 1
    width = np.add.reduceat(letter, np.stack([starts, ends], 1).ravel()[:-1])[::2] if len(starts) else np.zeros(0, int)
    keep = size >= least
    inside = np.repeat(keep, width)
    ends = np.r_[0, np.cumsum(width[keep])].astype(np.int64)
    return pa.LargeStringArray.from_buffers(int(keep.sum()), pa.py_buffer(ends), pa.py_buffer(data[letter][inside].tobytes()))


def word_counts(documents: DataFrame, every: int = 97, length: int = 5, times: int = 3) -> DataFrame:
    """``word, n`` for words of at least ``length`` characters that occur at least ``times`` times."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in buffers.slices(batches):
            counts = pc.value_counts(spelled(batch, every, length))
            held.append(pa.table({"word": counts.field(0), "n": counts.field(1)}))
            if sum(t.num_rows for t in held) >= HELD:
                held = [pa.concat_tables(held).group_by("word").aggregate([("n", "sum")]).rename_columns(["word", "n"])]
                if held[0].num_rows >= HELD // 2:
                    yield from held[0].cast(pa.schema([("word", pa.string()), ("n", pa.int64())])).to_batches(1 << 16)
                    held = []
        if held:
            whole = pa.concat_tables(held).group_by("word").aggregate([("n", "sum")]).rename_columns(["word", "n"])
            yield from whole.cast(pa.schema([("word", pa.string()), ("n", pa.int64())])).to_batches(1 << 16)

    return documents.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= times)


class Letters:
    """The characters of a batch of words in one array, and where each word starts and ends."""

    def __init__(self, words: pa.Array):
        self.codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
        self.ends = np.cumsum(pc.utf8_length(words).to_numpy(zero_copy_only=False)).astype(np.int64)
        self.starts = np.r_[0, self.ends[:-1]]
        inside = np.ones(len(self.codes), bool)
        inside[self.ends - 1] = False
        self.padded = np.append(self.codes, np.uint32(0))         # spans may be empty at the very end
        #: Where bigrams start, the word of each, and its hash below ``GRAMS``.
        self.grams = np.flatnonzero(inside)
        self.word = np.searchsorted(self.ends, self.grams, "right")
        pair = self.codes[self.grams].astype(np.uint64) << np.uint64(32) | self.codes[self.grams + 1]
        self.place = (buffers.mix(pair) % np.uint64(GRAMS)).astype(np.int64)


def word_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return buffers.slices(batches, "word", 1 << 18)


def gram_counts(words: DataFrame) -> np.ndarray:
    """How many times each bigram occurs in the words, by the bigram's hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(GRAMS, np.int64)
        for batch in word_slices(batches):
            total += np.bincount(Letters(batch.column(0)).place, minlength=GRAMS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["place", "n"])

    counts = np.zeros(GRAMS, np.int64)
    for r in words.select("word").mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect():
        counts[r["place"]] = r["n"]
    return counts


def prefixes(letters: Letters, counts: np.ndarray) -> np.ndarray:
    """Numbers of the bigrams that are among the three rarest of their word, or equal to the third."""
    rank = counts[letters.place] * GRAMS + letters.place
    order = np.lexsort((rank, letters.word))
    third = rank[order[np.searchsorted(letters.word, np.arange(len(letters.ends))) + 2]]
    return np.flatnonzero(rank <= third[letters.word])


def pivots(letters: Letters, counts: np.ndarray, prefix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per word the two bigrams of its prefix that do not overlap and are rarest together, the left one first.

    All words are walked at once, one prefix bigram a step.  A bigram's partner is the rarest
    earlier one, leaving out the last if that overlaps.
    """
    word, at, cost = letters.word[prefix], letters.grams[prefix], counts[letters.place[prefix]]
    first = np.searchsorted(word, np.arange(len(letters.ends) + 1))
    sizes = np.diff(first)
    left, right = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    best = np.full(len(sizes), np.iinfo(np.int64).max)
    rarest, before = first[:-1].copy(), np.full(len(sizes), -1)       # of all earlier bigrams, and of all but the last
    for step in range(1, int(sizes.max(initial=0))):
        w = np.flatnonzero(sizes > step)
        now = first[w] + step
        partner = np.where(at[now] - at[now - 1] > 1, rarest[w], before[w])
        total = np.where(partner >= 0, cost[partner] + cost[now], np.iinfo(np.int64).max)
        better = total < best[w]
        best[w[better]], left[w[better]], right[w[better]] = total[better], at[partner[better]], at[now[better]]
        before[w] = rarest[w]
        rarest[w] = np.where(cost[now] < cost[rarest[w]], now, rarest[w])
    return left, right


def meeting_keys(letters: Letters, word: np.ndarray, gram: np.ndarray, from_start: bool) -> tuple[np.ndarray, np.ndarray]:
    """Join keys for an edit on one side of a bigram, and the word of each.

    ``from_start`` means that the edit comes after the bigram, so that the text from the
    start of the word to the bigram's end is equal in both words.  Of the ``rest`` characters
    on the edit's side, the first or the last half is equal too.  One word may have one more
    character than the other; the smaller number counts, so both are tried.
    """
    a, b = letters.starts[word], letters.ends[word]
    low, high = (a, gram + 2) if from_start else (gram, b)
    same = buffers.span_hashes(letters.padded, low, high)
    size = b - a - (high - low)
    words, keys = [], []
    for fewer in (0, 1):
        use = size >= fewer
        rest, own, known = (size - fewer)[use], word[use], (high - low)[use]
        lead, half = (high if from_start else a)[use], rest // 2
        shape = buffers.mix((known * 2 + from_start).astype(np.uint64) << np.uint64(32) | rest.astype(np.uint64))
        for place, start, stop in ((1, lead, lead + half), (2, (b if from_start else low)[use] - (rest - half), (b if from_start else low)[use])):
            keys.append(buffers.mix(same[use] + buffers.mix(shape + buffers.span_hashes(letters.padded, start, stop) + np.uint64(place))))
            words.append(own)
    return np.concatenate(words), np.concatenate(keys)


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for all ordered pairs of ``word, n`` rows that are one edit apart.

    Words must be distinct, have at least four characters and not be null.
    """
    counts = gram_counts(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in word_slices(batches):
            letters = Letters(batch.column(0))
            prefix = prefixes(letters, counts)
            left, right = pivots(letters, counts, prefix)
            every = np.arange(batch.num_rows)
            # One bit for each kind of letter: an edit changes two bits at most.
            kinds = np.bitwise_or.reduceat(np.uint64(1) << (letters.codes % 64).astype(np.uint64), letters.starts).view(np.int64)
            # An edit before the right pivot leaves that one, any other leaves the left one.
            for pivot, sides in ((True, ((every, left, True), (every, right, False))),
                                 (False, [(letters.word[prefix], letters.grams[prefix], side) for side in (True, False)])):
                own, key = map(np.concatenate, zip(*(meeting_keys(letters, *side) for side in sides), strict=True))
                order = np.lexsort((key, own))
                own, key = own[order], key[order]
                new = np.r_[True, (own[1:] != own[:-1]) | (key[1:] != key[:-1])]
                own, key = own[new], key[new]
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(np.full(len(own), pivot)), pa.array(kinds[own]),
                                                  *batch.take(pa.array(own)).columns], names=["key", "pivot", "kinds", "word", "n"])

    keyed = checkpointed(words.select("word", "n").mapInArrow(run, "key long, pivot boolean, kinds long, word string, n long"))
    a, b = keyed.where("pivot").alias("a"), keyed.where("not pivot").alias("b")
    met = a.join(b, F.expr("a.key = b.key and bit_count(a.kinds ^ b.kinds) <= 2 and levenshtein(a.word, b.word, 1) = 1"))
    both = F.array(F.struct(F.col("a.word").alias("word"), F.col("b.word").alias("near"), F.col("b.n").alias("near_n")),
                   F.struct(F.col("b.word").alias("word"), F.col("a.word").alias("near"), F.col("a.n").alias("near_n")))
    # Dealt by word alone, so that grouping by word needs no second shuffle; a word has few near ones.
    return met.select(F.inline(both)).repartition("word").distinct()


def variants(words: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``word, n``.

    ``form`` is the near word that occurs most, if at least twice as often (of equally
    frequent ones the first in code-point order).  ``root`` is where following forms ends.
    """
    words = checkpointed(words)
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    known = words.join(near, "word", "left")
    better = -F.col("best.less") >= 2 * F.col("n")
    formed = checkpointed(known.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                       F.when(better, F.col("best.near")).alias("form"), F.when(better, -F.col("best.less")).alias("form_n")))
    # Each round doubles the number of steps taken; a form is at least twice as frequent, so there are few.
    steps = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = checkpointed(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        steps = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return formed.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark, folder: str) -> DataFrame:
    """Every frequent word of the documents with the more frequent form that it misspells."""
    return variants(word_counts(read(spark, folder, "documents").select("doc_id", "text")))
