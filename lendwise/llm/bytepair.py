"""Byte-pair merges of a published vocabulary, applied to many words at once.

``Merges`` reads a vocabulary file.  Short words are merged together as rows of one
matrix; a long word streams through a buffer whose size depends on the merge list
alone (see :meth:`Merges.stream`).  ``ByteEncoder`` and ``WordEncoder`` add the two
ways in which the supported vocabularies cut a text into words.
"""

from __future__ import annotations

import json
import re
import string
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex

from lendwise.llm import buffers

#: Words of at most this many bytes are merged as rows of a matrix.
SHORT = 48
#: Pieces or words of text whose ids a task remembers at a time.
REMEMBERED = 400_000
#: Stands between pieces whose words are found in one go; no printable piece holds it.
END = "\x01"
_NONE = np.iinfo(np.int32).max

#: Kind of each byte of a text; OTHER are control characters and parts of longer code points.
SPACE, LETTER, DIGIT, SIGN, OTHER = range(5)
KIND = np.full(256, OTHER, np.uint8)
KIND[33:127] = SIGN
KIND[[*b"0123456789"]] = DIGIT
KIND[[*string.ascii_letters.encode()]] = LETTER
KIND[buffers.SPACE] = SPACE


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the code
    points from 256 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class Merges:
    """The merge list of one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            told = json.load(file)
        vocab, suffix = told["model"]["vocab"], told["model"].get("end_of_word_suffix") or ""
        letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in told["added_tokens"]}
        self.inner = np.array([vocab[c] for c in letters], np.int32)
        self.final = np.array([vocab[c + suffix] for c in letters], np.int32)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in told["model"]["merges"]]
        self.left = np.array([vocab[a] for a, _ in pairs], np.int64)
        self.right = np.array([vocab[b] for _, b in pairs], np.int64)
        self.made = np.array([vocab[a + b] for a, b in pairs], np.int32)
        keys = self.left << 32 | self.right
        self.order = np.argsort(keys, kind="stable").astype(np.int32)
        self.keys = keys[self.order]
        back = {c: b for b, c in enumerate(letters)}
        size = 1 + max([*vocab.values(), *self.special.values()])
        self.bytes = [b""] * size
        for token, i in vocab.items():
            self.bytes[i] = bytes(back[c] for c in token.removesuffix(suffix)) if set(token) <= back.keys() else token.encode()
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        self.lookahead = self.reach()

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place of each pair in the merge list; a large number if it has none."""
        key = left.astype(np.int64) << 32 | right.astype(np.int64)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.order[at], _NONE)

    def reach(self) -> int:
        """How many bytes after a token can still change it.

        A token is taken from its place only by a merge with its right neighbour, and
        whether that neighbour stands there depends on merges earlier in the list.
        Following these chains in list order gives the longest reach.
        """
        size = len(self.bytes)
        length = [len(b) for b in self.bytes]
        forms = [0] * size                               # reach beyond a token that decides whether it forms
        taken: list[tuple[list[int], list[int]]] = [([], []) for _ in range(size)]

        def lost(token: int, before: int) -> int:
            ranks, reach = taken[token]
            k = bisect_left(ranks, before)
            return reach[k - 1] if k else 0

        most = 0
        for rank, (a, b, t) in enumerate(zip(self.left.tolist(), self.right.tolist(), self.made.tolist(), strict=True)):
            b_kept = max(forms[b], lost(b, rank))
            forms[t] = max(forms[t], b_kept, max(forms[a], lost(a, rank)) - length[b])
            ranks, reach = taken[a]
            ranks.append(rank)
            reach.append(max(reach[-1] if reach else 0, length[b] + b_kept))
            most = max(most, forms[t], reach[-1])
        return most

    def words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids, and where each word's ids start and how many they are."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts, counts = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        parts, total = [], 0
        for i in np.flatnonzero(lengths > SHORT).tolist():
            ids = np.concatenate([*self.stream(words[i])])
            starts[i], counts[i] = total, len(ids)
            parts.append(ids)
            total += len(ids)
        low = 0
        for high in (6, 10, 16, 28, SHORT):
            rows = np.flatnonzero((lengths > low) & (lengths <= high))
            low = high
            for at in range(0, len(rows), 50_000):
                some = rows[at:at + 50_000]
                ids, own = self._matrix([words[i] for i in some.tolist()], lengths[some], high)
                starts[some], counts[some] = total + np.cumsum(own) - own, own
                parts.append(ids)
                total += len(ids)
        return np.concatenate([*parts, np.zeros(0, "<i4")]).astype("<i4"), starts, counts

    def _matrix(self, words: list[bytes], lengths: np.ndarray, width: int, ended: bool = True) -> tuple[np.ndarray, np.ndarray]:
        n = len(words)
        raw = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(n, width)
        columns = np.arange(width)
        ids = np.where(columns < lengths[:, None], self.inner[raw], -1).astype(np.int32)
        if ended:
            ids[np.arange(n), lengths - 1] = self.final[raw[np.arange(n), lengths - 1]]
        ids = np.hstack([ids, np.full((n, 1), -1, np.int32)])
        rank = np.full((n, width + 1), _NONE, np.int32)
        rank[:, :-1] = self.ranks(ids[:, :-1], ids[:, 1:])
        done, live = ids.copy(), np.arange(n)
        while len(live):
            at = rank.argmin(axis=1)                     # the first of equal ranks: leftmost
            best = rank[np.arange(len(live)), at]
            open_ = best != _NONE
            done[live[~open_]] = ids[~open_]
            ids, rank, live, at, best = ids[open_], rank[open_], live[open_], at[open_], best[open_]
            if not len(live):
                break
            row = np.arange(len(live))
            shift = np.minimum(np.arange(width + 1) + (np.arange(width + 1) > at[:, None]), width)
            ids, rank = np.take_along_axis(ids, shift, 1), np.take_along_axis(rank, shift, 1)
            ids[row, at] = self.made[best]
            rank[row, at] = self.ranks(ids[row, at], ids[row, np.minimum(at + 1, width)])
            left = np.maximum(at - 1, 0)
            rank[row, left] = np.where(at > 0, self.ranks(ids[row, left], ids[row, at]), rank[row, left])
        kept = done >= 0
        return done[kept].astype("<i4"), kept.sum(axis=1)

    def stream(self, word: bytes, block: int = 256) -> Iterator[np.ndarray]:
        """Ids of a word of any length, in parts, from a buffer of constant size.

        A token is given out once ``lookahead`` bytes after it are known, for then no
        later byte can change it; what follows it is merged as a word of its own.
        """
        reach, at = self.lookahead, 0
        width = block + reach
        while len(word) - at > width:
            part = word[at:at + width]
            ids, _ = self._matrix([part], np.array([width]), width, ended=False)
            ends = np.cumsum([len(self.bytes[i]) for i in ids.tolist()])
            stable = max(1, int(np.searchsorted(ends, width - reach, "right")))
            yield ids[:stable]
            at += int(ends[stable - 1])
        if at < len(word):
            part = word[at:]
            yield self._matrix([part], np.array([len(part)]), len(part))[0]


class _Encoder:
    """Ids of whole texts; remembers the ids of strings that were seen before."""

    WORD: regex.Pattern

    def __init__(self, path: str):
        self.merges = Merges(path)
        self.special = regex.compile("(" + "|".join(map(re.escape, sorted(self.merges.special, key=len, reverse=True))) + ")")
        self.marks = list(self.merges.special)
        self.known: dict = {}

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """The ids of each text."""
        raise NotImplementedError


class ByteEncoder(_Encoder):
    """Byte-level words that keep the space before them."""

    WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
    BULK = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}\x01]+|\s+|\x01")
    RUN = re.compile(r"\s\s|\0")
    CUT = re.compile(r"(?<=\S)(?= )")

    def pieces(self, text: str) -> list[str]:
        """The text cut where no token crosses.

        Pieces lack the space before them; one with a zero byte before it stands for itself.
        """
        if not text:
            return []
        if self.RUN.search(text):
            return ["\0" + x for x in self.CUT.split(text)]
        return ("\0" + text.replace("\n", " \n")).split(" ")

    def split(self, piece: str) -> list[str]:
        """The words of a piece to which merges are confined."""
        return self.WORD.findall(piece[1:] if piece[:1] == "\0" else piece if piece[:1] == "\n" else " " + piece)

    def joined(self, pieces: list[str]) -> str:
        """Printable pieces as one text with END between them."""
        return " " + (END + " ").join(pieces)

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        cut = []
        for text in texts:
            if any(mark in text for mark in self.marks):
                cut.append([x for k, part in enumerate(self.special.split(text)) for x in ([(part,)] if k % 2 else self.pieces(part))])
            else:
                cut.append(self.pieces(text))
        new = [p for p in set().union(*cut) - self.known.keys()]
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = list(set().union(*cut))
        self._learn(new)
        get = self.known.__getitem__
        return [np.frombuffer(b"".join(map(get, pieces)), "<i4") for pieces in cut]

    def _learn(self, pieces: list) -> None:
        plain = [p for p in pieces if p and type(p) is str and p.isprintable()]
        other = [p for p in pieces if not p or type(p) is tuple or not p.isprintable()]
        # None ends a piece: unlike END, it can't be a word of a piece that isn't printable.
        words = [*(None if w == END else w for w in self.BULK.findall(self.joined(plain))), None] if plain else []
        for piece in other:
            words += [None] if type(piece) is tuple else [*self.split(piece), None]
        index = {None: 0}
        at = np.fromiter((index.setdefault(w, len(index)) for w in words), np.int64, len(words))
        flat, starts, counts = self.merges.words([b"" if w is None else w.encode() for w in index])
        own = counts[at]
        ends = np.cumsum(own)
        data = flat[np.repeat(starts[at] - ends + own, own) + np.arange(own.sum())].tobytes()
        begin = 0
        for piece, end in zip(plain + other, (ends[at == 0] * 4).tolist(), strict=True):
            self.known[piece] = data[begin:end]
            begin = end
        for piece in other:
            if type(piece) is tuple:
                self.known[piece] = np.array([self.merges.special[piece[0]]], "<i4").tobytes()


class WordEncoder(_Encoder):
    """Lower-case words with a word-end mark; white space is dropped.

    Many texts are cut into words at once, on their bytes.  A run of other bytes than white
    space that holds anything but ASCII and ``letters`` is cut by :meth:`split` instead.
    """

    WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

    def __init__(self, path: str):
        super().__init__(path)
        from tokenizers import Tokenizer

        self.normal = Tokenizer.from_file(path).normalizer.normalize_str
        #: Lower case of the letters that take two bytes in UTF-8, 0 for other code points.
        self.letters = np.zeros(0x800, np.uint16)
        for code in range(0x80, 0x800):
            low = self.normal(chr(code))
            if regex.fullmatch(r"\p{L}", low) and 0x80 <= ord(low) < 0x800:
                self.letters[code] = ord(low)

    def split(self, piece: str) -> list[str]:
        """The words of a piece without regard to kinds of bytes."""
        return self.WORD.findall(piece.lower() if piece.isascii() else self.normal(piece))

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        cut = [self.special.split(text) if any(mark in text for mark in self.marks) else [text] for text in texts]
        found = iter(self._encode([part.encode() for parts in cut for part in parts[::2]]))
        return [next(found) if len(parts) == 1 else
                np.concatenate([np.array([self.merges.special[part]], "<i4") if k % 2 else next(found) for k, part in enumerate(parts)])
                for parts in cut]

    def _encode(self, texts: list[bytes]) -> list[np.ndarray]:
        words, bounds = self.words(texts)
        coded = words.dictionary_encode()
        different, at = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        new = [w for w in different if w not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = different
        self._learn(new)
        ids = [self.known[w] for w in different]
        counts = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts, own = np.cumsum(counts) - counts, counts[at]
        ends = np.r_[0, np.cumsum(own)]
        flat = np.frombuffer(b"".join(ids), "<i4")[np.repeat(starts[at] - ends[:-1], own) + np.arange(ends[-1])]
        bounds = ends[bounds].tolist()
        return [flat[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]

    def words(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """The words of all texts, and the index of each text's first word with the number of words last."""
        raw = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n\n", np.uint8)
        data, kind = buffers.LOWER[raw], KIND[raw]
        lead = np.flatnonzero((raw >= 0xC0) & (raw < 0xE0))
        low = self.letters[(raw[lead] & 31).astype(np.int64) << 6 | raw[lead + 1] & 63]
        lead, low = lead[low > 0], low[low > 0]
        data[lead], data[lead + 1] = 0xC0 | low >> 6, 0x80 | low & 63
        kind[lead] = kind[lead + 1] = LETTER
        other = np.flatnonzero(kind == OTHER)
        if len(other):
            spaces = np.flatnonzero(kind == SPACE)
            after = np.unique(np.searchsorted(spaces, other))
            edge = np.zeros(len(raw), np.int8)
            edge[spaces[after - 1] + 1] = 1
            edge[spaces[after]] -= 1
            whole = np.cumsum(edge, dtype=np.int8).view(bool)
            data[whole], kind[whole] = raw[whole], OTHER
        first = np.r_[False, kind[1:] != kind[:-1]] & (kind != SPACE) | (kind == DIGIT)
        # An apostrophe that no sign precedes takes the ending after it along.
        mark = np.flatnonzero(first & (data == ord("'")) & (kind == SIGN))
        one, two = data[mark + 1], data[mark + 2]
        short = np.isin(one, [*b"stmd"])
        long = np.isin(one, [*b"rv"]) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        first[mark[short | long] + 1] = False
        rest = np.r_[mark[short] + 2, mark[long] + 3]
        first[rest] |= kind[rest] == LETTER
        kept = kind != SPACE
        data = data[kept]
        offsets = np.append(np.flatnonzero(first[kept]), len(data))
        words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        begins = np.cumsum([1, *(len(t) + 1 for t in texts)])
        return words, np.searchsorted(np.flatnonzero(first), begins)

    def _learn(self, new: list[bytes]) -> None:
        cut = {w: [x.encode() for x in self.split(w.decode())] for w in new if not w.isalnum()}
        words = [w for w in new if w.isalnum()]
        words += {x for parts in cut.values() for x in parts}.difference(self.known, words)
        flat, starts, counts = self.merges.words(words)
        data = flat.tobytes()
        for word, a, n in zip(words, (starts * 4).tolist(), (counts * 4).tolist(), strict=True):
            self.known[word] = data[a:a + n]
        for word, parts in cut.items():
            self.known[word] = b"".join([self.known[x] for x in parts])


@lru_cache(maxsize=2)
def encoder(kind: type, path: str) -> _Encoder:
    """One encoder per worker process and file."""
    return kind(path)
