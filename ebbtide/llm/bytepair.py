"""Byte-level byte-pair encoding and decoding.

The merge ranks are compiled, as texts need it, into a transducer that reads a
piece of text byte by byte. Its states are the beginnings of tokens. Two tokens
may stand side by side only if merging their joined bytes gives them back; so
each prefix has one encoding. Where the bytes go on with no token, the longest
one read that may follow the last is written; the lookahead is at most the
longest token, and only where no token fits is the last one taken back. Which
tokens may follow each other is worked out on first use and kept. The pieces that
some texts bring along for the first time go through it side by side, one token
of each at a time.

A rank file has one line per token: its bytes in base 64, a blank, its id.

Defined results: null encodes as an empty text; an empty text has no tokens; an
empty table gives an empty result. All other columns stay as they are.
"""

from __future__ import annotations

import base64
import codecs
import re
import struct
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.session import ship_package

#: The pieces of a text that are encoded separately: English contractions, runs
#: of letters, digits or other signs with a blank before them, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _latin_pattern() -> str:
    """The split pattern with its classes spelt out for characters up to U+00FF,
    which most texts do not exceed; the plain matcher reads them faster."""
    characters = "".join(map(chr, range(256)))
    letter, number, blank = (re.escape("".join(regex.findall(kind, characters))) for kind in (r"\p{L}", r"\p{N}", r"\s"))
    return (rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{blank}{letter}{number}]+"
            rf"|[{blank}]+(?![^{blank}])|[{blank}]+")


_any_pieces = regex.compile(SPLIT_PATTERN).findall
_latin_pieces = re.compile(_latin_pattern()).findall


def pieces(text: str) -> list[str]:
    """The parts of a text that are encoded separately."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return _any_pieces(text)
    return _latin_pieces(text)


def read_ranks(lines: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


class Transducer:
    """Encoder of single pieces. Its states are the beginnings of tokens, so
    their number depends on the vocabulary alone, however many texts are read."""

    MAX_PAIRS = 500_000
    NO_PAIR = 1 << 62

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        #: Moves by state and byte, and the longest token read on the way to each state (-1: none).
        self.moves: dict[int, int] = {}
        self.longest: list[int] = [-1]
        size = max(self.tokens, default=-1) + 2
        #: Per token its number of bytes and the longest token that it begins with.
        self.sizes, self.shorter = np.zeros(size, np.int64), np.full(size, -1, np.int64)
        for token, rank in sorted(ranks.items()):
            state = 0
            for byte in token:
                key = state << 8 | byte
                if key not in self.moves:
                    # A token comes after all tokens that it begins with.
                    self.moves[key] = len(self.longest)
                    self.longest.append(self.longest[state])
                state = self.moves[key]
            self.sizes[rank], self.shorter[rank] = len(token), self.longest[state]
            self.longest[state] = rank
        #: The same moves in order, to look up many at once; the last one is never asked for.
        moves = sorted(self.moves.items())
        self.move_keys = np.array([key for key, _ in moves] + [1 << 62], np.int64)
        self.move_ends = np.array([state for _, state in moves] + [0], np.int64)
        self.longest_read = np.array(self.longest, np.int64)
        self.halves: dict[int, tuple[int, ...] | None] = {}
        #: By last token and longest token read: the longest beginning that may follow.
        self.next: dict[int, int] = {}
        self._forget_pairs()

    def _forget_pairs(self) -> None:
        """Empty the ordered form of ``next``."""
        self.pair_keys, self.pair_fits = np.array([self.NO_PAIR]), np.array([-1])

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; none for a single byte."""
        if token not in self.halves:
            data = self.tokens[token]
            parts = [data[i:i + 1] for i in range(len(data))]
            while len(parts) > 2:
                rank, at = min((self.ranks.get(parts[i] + parts[i + 1], token), i) for i in range(len(parts) - 1))
                if rank == token:
                    break
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            # A token that merging cannot reach only stands for a whole piece.
            self.halves[token] = tuple(self.ranks[p] for p in parts) if len(parts) == 2 else None
        return self.halves[token]

    def _reached(self, token: int) -> bool:
        return len(self.tokens[token]) == 1 or self._halves(token) is not None

    def _may_follow(self, before: int, token: int) -> bool:
        """Whether merging the joined bytes gives back the same two tokens.

        Undoes the merges of both, latest first: no merge across their border
        may come earlier than one that was needed inside them.
        """
        if not self._reached(token):
            return False
        left, right, limit = before, token, 1 << 40
        while left >= 0:
            if self.ranks.get(self.tokens[left] + self.tokens[right], limit) < limit:
                return False
            inner, outer = self._halves(left), self._halves(right)
            if inner and (left > right or not outer):
                # Of equal merges the left one comes first.
                left, limit = inner[1], left
            elif outer:
                right, limit = outer[0], right + 1
            else:
                break
        return True

    def _following(self, before: int, token: int) -> int:
        """The longest of ``token`` and the tokens it begins with that may follow ``before``, or -1."""
        while token >= 0 and not self._may_follow(before, token):
            token = int(self.shorter[token])
        return token

    def encode(self, data: bytes) -> list[int]:
        if data in self.ranks:
            return [self.ranks[data]]
        if len(self.next) > self.MAX_PAIRS:
            self.next.clear()
        known, tokens, move, longest = self.next.get, self.tokens, self.moves.get, self.longest
        out, last, at, dead, size = [], -1, 0, set(), len(data)
        while at < size:
            # Move from state to state while the bytes go on with some token.
            state = 0
            for byte in data[at:]:
                further = move(state << 8 | byte)
                if further is None:
                    break
                state = further
            token = longest[state]
            while True:
                while token >= 0:
                    fit = known((last << 32) + token)
                    if fit is None:
                        fit = self.next[(last << 32) + token] = self._following(last, token)
                    token = fit
                    if token < 0 or not dead or at + len(tokens[token]) not in dead:
                        break
                    token = int(self.shorter[token])
                if token >= 0:
                    break
                # No token goes on from here: take the last one back for a shorter one.
                dead.add(at)
                at -= len(tokens[last])
                token = int(self.shorter[out.pop()])
                last = out[-1] if out else -1
            out.append(token)
            last = token
            at += len(tokens[token])
        return out

    def _longest_at(self, data: np.ndarray, at: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The longest token that begins at each place and ends before its end, or -1."""
        reached, moving, states, place = np.zeros(len(at), np.int64), np.arange(len(at)), np.zeros(len(at), np.int64), at
        while len(moving):
            keys = states << 8 | data[place]
            found = self.move_keys.searchsorted(keys)
            on = np.flatnonzero(self.move_keys[found] == keys)
            moving, states, place = moving[on], self.move_ends[found[on]], place[on] + 1
            reached[moving] = states
            on = np.flatnonzero(place < ends[moving])
            moving, states, place = moving[on], states[on], place[on]
        return self.longest_read[reached]

    def _fits(self, last: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """What ``_following`` gives for each last token and token; -1 stays."""
        keys = np.where(tokens < 0, self.NO_PAIR, (last << 32) + tokens)
        found = self.pair_keys.searchsorted(keys)
        new = np.unique(keys[self.pair_keys[found] != keys])
        if len(new):
            if len(self.pair_keys) > self.MAX_PAIRS:
                self._forget_pairs()
                return self._fits(last, tokens)
            places = self.pair_keys.searchsorted(new)
            self.pair_fits = np.insert(self.pair_fits, places, [self._following(key >> 32, key & 0xFFFFFFFF) for key in new.tolist()])
            self.pair_keys = np.insert(self.pair_keys, places, new)
            found = self.pair_keys.searchsorted(keys)
        return self.pair_fits[found]

    def encode_many(self, parts: list[bytes]) -> list[bytes]:
        """Packed ids of many pieces of less than 64 bytes that are no tokens
        themselves: what ``encode`` does, for all of them side by side."""
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        data, ends = np.frombuffer(b"".join(parts), np.uint8), lengths.cumsum()
        begins = ends - lengths
        out = np.zeros((len(parts), lengths.max(initial=0) + 1), np.int32)
        out[:, 0] = -1
        # Per piece: how many tokens are written, the place after them, and the places from which no token goes on.
        count, at, dead = np.zeros(len(parts), np.int64), begins.copy(), np.zeros(len(parts), np.int64)
        going, tokens = np.arange(len(parts)), self._longest_at(data, begins, ends)
        while len(going):
            tokens = self._fits(out[going, count[going]].astype(np.int64), tokens)
            after = at[going] + self.sizes[tokens]
            none, closed = tokens < 0, (dead[going] >> (after - begins[going]).clip(0, 63)) & 1 == 1
            tokens[closed & ~none] = self.shorter[tokens[closed & ~none]]
            # Take the last token back for a shorter one.
            back = going[none]
            dead[back] |= 1 << (at[back] - begins[back])
            taken = out[back, count[back]]
            at[back] -= self.sizes[taken]
            count[back] -= 1
            tokens[none] = self.shorter[taken]
            # Write the token and go on behind it.
            write = ~none & ~closed
            on = going[write]
            count[on] += 1
            out[on, count[on]] = tokens[write]
            at[on] = after[write]
            more = at[going] < ends[going]
            write, going, tokens = write[more], going[more], tokens[more]
            on = going[write]
            tokens[write] = self._longest_at(data, at[on], ends[on])
        packed = out[:, 1:][np.arange(out.shape[1] - 1) < count[:, None]].astype("<u4").tobytes()
        stops = (4 * count.cumsum()).tolist()
        return [packed[a:b] for a, b in zip([0, *stops], stops)]


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Token ids of texts. It remembers pieces; when it is full, those used
    since the last time outlive the others."""

    MAX_PIECES = 100_000
    #: Characters of the texts that are encoded together.
    GROUP = 1_000_000
    _ready: dict[int, Encoder] = {}

    def __init__(self, lines: bytes):
        self.transducer = Transducer(read_ranks(lines))
        self.token_bytes = TokenBytes(self.transducer.tokens)
        self.known: dict[str, bytes] = {}
        self.former: dict[str, bytes] = {}

    @classmethod
    def of(cls, lines: bytes) -> Encoder:
        """One encoder per rank file and process."""
        key = hash(lines)
        if key not in cls._ready:
            cls._ready[key] = cls(lines)
        return cls._ready[key]

    def _learn(self, found: set[str]) -> list[str]:
        """Encode those of the pieces that are not known; returns the long ones among them."""
        if len(self.known) >= self.MAX_PIECES:
            self.former, self.known = self.known, {}
        known, former, ranks = self.known, self.former, self.transducer.ranks
        short, waiting, long = [], [], []
        for piece in found.difference(known):
            if (ids := former.get(piece)) is not None:
                known[piece] = ids
            elif (rank := ranks.get(data := piece.encode("utf-8"))) is not None:
                known[piece] = _packed([rank])
            elif len(data) > 63:
                known[piece] = _packed(self.transducer.encode(data))
                long.append(piece)
            else:
                short.append(piece)
                waiting.append(data)
        known.update(zip(short, self.transducer.encode_many(waiting)))
        return long

    def _encode_group(self, texts: list[str]) -> Iterator[bytes]:
        parts = [pieces(text) for text in texts]
        long = self._learn(set(chain.from_iterable(parts)))
        for found in parts:
            yield b"".join(map(self.known.__getitem__, found))
        for piece in long:
            del self.known[piece]

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of every text as little-endian unsigned 32-bit integers."""
        group, size = [], 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size >= self.GROUP:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)


class TokenBytes:
    """The bytes of all tokens in one array, to look up many ids at once."""

    def __init__(self, tokens: dict[int, bytes]):
        self.sizes = np.zeros(max(tokens, default=-1) + 1, np.int64)
        self.sizes[list(tokens)] = [len(token) for token in tokens.values()]
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(tokens[i] for i in sorted(tokens)), np.uint8)

    def join(self, ids: np.ndarray) -> bytes:
        sizes = self.sizes[ids]
        if not sizes.all():
            raise KeyError(int(ids[sizes.argmin()]))
        ends = np.cumsum(sizes)
        return self.data[np.repeat(self.starts[ids] - ends + sizes, sizes) + np.arange(sizes.sum())].tobytes()


def decoded(ids: list[int] | np.ndarray, tokens: dict[int, bytes] | TokenBytes, step: int = 4096) -> Iterator[str]:
    """The text of ids in parts. A character whose bytes are spread over two
    parts is held back until it is whole; broken bytes become U+FFFD."""
    table = tokens if isinstance(tokens, TokenBytes) else TokenBytes(tokens)
    characters = codecs.getincrementaldecoder("utf-8")("replace")
    for start in range(0, len(ids), step):
        yield characters.decode(table.join(np.asarray(ids[start:start + step], np.int64)))
    yield characters.decode(b"", final=True)


def _shared_ranks(spark, path: str):
    """The rank file as a broadcast; the driver reads it, so that executors need
    no copy (its size is that of a vocabulary)."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, ranks_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with token_ids: the ids of ``text_col`` as little-endian
    unsigned 32-bit integers, the layout of training files."""
    ship_package(docs.sparkSession)
    lines = _shared_ranks(docs.sparkSession, ranks_path)

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        encoder = Encoder.of(lines.value)
        return pa.array(encoder.encode(t.as_py() or "" for t in texts), pa.binary())

    return docs.withColumn("token_ids", ids(text_col))


def as_numbers(ids_col: str = "token_ids") -> Column:
    """Packed ids as an array of numbers."""

    @F.arrow_udf("array<int>")
    def numbers(ids: pa.Array) -> pa.Array:
        return pa.array((None if i.as_py() is None else np.frombuffer(i.as_py(), "<i4") for i in ids), pa.list_(pa.int32()))

    return numbers(ids_col)


def decode(encoded: DataFrame, ranks_path: str, into: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its token_ids in column ``into``."""
    ship_package(encoded.sparkSession)
    lines = _shared_ranks(encoded.sparkSession, ranks_path)

    @F.arrow_udf("string")
    def texts(ids: pa.Array) -> pa.Array:
        tokens = Encoder.of(lines.value).token_bytes
        return pa.array(("".join(decoded(np.frombuffer(i.as_py() or b"", "<u4"), tokens)) for i in ids), pa.string())

    return encoded.withColumn(into, texts("token_ids"))
