"""Byte-level BPE: texts to token ids and back.

Texts are cut into pieces by an automaton instead of a regular expression. What a character
does to the automaton is a function of state to state. Such functions can be joined in any
grouping, and joined they are always one of a few. So a long array of characters is cut into
rows, the functions of all rows are joined at once, and the true states are filled in
afterwards.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import chain
from math import isqrt

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.tables import read
from tablesync.llm.words import mixed, powers

#: Name of the rank file in the tokenizer folder.
RANKS = "byte_bpe_50k.tiktoken"
#: Characters cut at once, and pieces that a worker remembers.
BLOCK_CHARACTERS, REMEMBERED_PIECES = 1 << 20, 300_000

#: Code points that count as white space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

LETTER, DIGIT, OTHER, SPACE = range(4)
# What a character means to the automaton: the four classes, where SPACE has more white space
# or the end after it; the last white space before something else; a blank there; an
# apostrophe that begins a contraction of one or two letters; the end of a text.
LAST_SPACE, LAST_BLANK, SHORT, LONG, END = range(4, 9)
# States: nothing open, an open run of each class, a blank waiting for its run, one or two letters left of a contraction.
FRESH, IN_LETTERS, IN_DIGITS, IN_OTHER, IN_SPACE, AFTER_BLANK, ONE_LEFT, TWO_LEFT = range(8)


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """The next state, and whether a piece starts, by symbol and state."""
    following = np.zeros((9, 8), np.uint8)
    starts = np.ones((9, 8), bool)
    for symbol, run in ((LETTER, IN_LETTERS), (DIGIT, IN_DIGITS), (OTHER, IN_OTHER), (SPACE, IN_SPACE)):
        following[symbol] = run
        starts[symbol, run] = False
    starts[[LETTER, DIGIT, OTHER], AFTER_BLANK] = False
    following[LETTER, [ONE_LEFT, TWO_LEFT]] = [FRESH, ONE_LEFT]
    starts[LETTER, [ONE_LEFT, TWO_LEFT]] = False
    following[LAST_BLANK] = AFTER_BLANK
    for symbol, run in ((SHORT, ONE_LEFT), (LONG, TWO_LEFT)):
        following[symbol] = run
        following[symbol, [IN_OTHER, AFTER_BLANK]] = IN_OTHER
        starts[symbol, [IN_OTHER, AFTER_BLANK]] = False
    return following, starts


FOLLOWING, STARTS = _automaton()


def _joined_functions() -> tuple[np.ndarray, np.ndarray]:
    """All functions of state that characters can have together, and which one a further symbol makes of each."""
    functions, further = [tuple(range(8))], []
    for function in functions:
        further.append([])
        for symbol in range(9):
            longer = tuple(FOLLOWING[symbol, list(function)].tolist())
            if longer not in functions:
                functions.append(longer)
            further[-1].append(functions.index(longer))
    return np.array(functions, np.uint8), np.array(further, np.intp).T


FUNCTIONS, FURTHER = _joined_functions()


@lru_cache(1)
def code_point_classes() -> np.ndarray:
    """The class of every code point."""
    first = {"L": LETTER, "N": DIGIT}
    found = np.fromiter((first.get(unicodedata.category(chr(i))[0], OTHER) for i in range(0x110000)), np.uint8, 0x110000)
    found[WHITE_SPACE] = SPACE
    return found


def _symbols(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """What each code point means to the automaton; ``ends`` are the places after each text."""
    symbols = code_point_classes()[points]
    symbols[ends] = END
    after = np.append(symbols[1:], END)
    last = (symbols == SPACE) & (after <= OTHER)
    symbols[last] = np.where(points[last] == 0x20, LAST_BLANK, LAST_SPACE)
    quotes = np.flatnonzero(points == ord("'"))
    padded = np.append(points, [0, 0])
    one, two = padded[quotes + 1], padded[quotes + 2]
    symbols[quotes[np.isin(one, [ord(x) for x in "stmd"])]] = SHORT
    for a, b in ("re", "ve", "ll"):
        symbols[quotes[(one == ord(a)) & (two == ord(b))]] = LONG
    return symbols


def piece_starts(symbols: np.ndarray) -> np.ndarray:
    """Places where a piece starts, by joining the functions of each row of a grid."""
    width = isqrt(len(symbols)) + 1
    rows = -(-len(symbols) // width)
    grid = np.full(rows * width, END, np.uint8)
    grid[: len(symbols)] = symbols
    columns = np.ascontiguousarray(grid.reshape(rows, width).T)
    joined = np.zeros(rows, np.intp)
    for column in columns:
        joined = FURTHER[column, joined]
    states = np.zeros(rows, np.uint8)
    for row in range(1, rows):
        states[row] = FUNCTIONS[joined[row - 1], states[row - 1]]
    starts = np.empty((width, rows), bool)
    for i, column in enumerate(columns):
        starts[i] = STARTS[column, states]
        states = FOLLOWING[column, states]
    return np.flatnonzero(starts.T.ravel()[: len(symbols)])


def _gathered(firsts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places of consecutive ranges, one after another."""
    return np.repeat(firsts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())


class BytePairs:
    """Encoder and decoder for one vocabulary of tokens and their ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.merge = tiktoken.Encoding("pieces", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.remembered: dict[bytes, list[int]] = {}
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.firsts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def _ids(self, piece: bytes) -> list[int]:
        if (ids := self.remembered.get(piece)) is None:
            if len(self.remembered) >= REMEMBERED_PIECES:
                self.remembered.clear()
            ids = self.remembered[piece] = self.merge(piece.decode("utf-8"))
        return ids

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """The ids of each text."""
        text = "\0".join(texts) + "\0"
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
        starts = piece_starts(_symbols(points, ends))
        sizes = 1 + (points >= 0x80).astype(np.int64) + (points >= 0x800) + (points >= 0x10000)
        before = np.concatenate([[0], np.cumsum(sizes)])
        data = text.encode("utf-8")
        firsts = before[starts]
        lengths = np.diff(firsts, append=len(data))
        place = np.arange(len(data)) - np.repeat(firsts, lengths)
        letters = np.frombuffer(data, np.uint8)
        values = (letters.astype(np.uint64) + np.uint64(1)) * powers(np.uint64(0x9E3779B97F4A7C15), int(lengths.max()))[place]
        _, example, kind = np.unique(mixed(np.add.reduceat(values, firsts)), return_index=True, return_inverse=True)
        place += np.repeat(firsts[example[kind]], lengths)
        other = letters != letters[np.minimum(place, len(letters) - 1, out=place)]
        other = np.flatnonzero(np.logical_or.reduceat(other, firsts) | (lengths != lengths[example[kind]]))
        kind[other] = np.arange(len(example), len(example) + len(other))  # equal hashes of different pieces
        example = np.concatenate([example, other])
        cut = zip(firsts[example].tolist(), (firsts + lengths)[example].tolist(), strict=True)
        found = [self._ids(data[a:b]) for a, b in cut]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter(chain.from_iterable(found), np.uint32, counts.sum())
        ids = flat[_gathered((np.cumsum(counts) - counts)[kind], counts[kind])]
        until = np.concatenate([[0], np.cumsum(counts[kind])])
        marks = np.searchsorted(starts, ends)
        begins = np.concatenate([[0], marks[:-1] + 1])
        return [ids[a:b] for a, b in zip(until[begins].tolist(), until[marks].tolist(), strict=True)]

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """Where the bytes of each token start in its text."""
        return (np.cumsum(self.lengths[ids]) - self.lengths[ids]).astype(np.uint32)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> bytes:
        """The bytes of the tokens, from the first one on."""
        if not len(ids):
            return b""
        lengths = np.diff(offsets, append=offsets[-1] + self.lengths[ids[-1]]).astype(np.int64)
        return self.bytes[_gathered(self.firsts[ids], lengths)].tobytes()


@lru_cache(2)
def byte_pairs(path: str) -> BytePairs:
    """The encoder of a file of ranks, loaded once in each process."""
    with open(path, "rb") as lines:
        return BytePairs({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def text_blocks(texts: Sequence[str | None]) -> list[list[str]]:
    """The texts (null: empty) in order, about ``BLOCK_CHARACTERS`` at a time."""
    found, size = [[]], 0
    for text in texts:
        if size >= BLOCK_CHARACTERS:
            found.append([])
            size = 0
        found[-1].append(text if isinstance(text, str) else "")
        size += len(found[-1][-1]) + 1
    return [block for block in found if block]


def encoder(path: str) -> Callable[[Column], Column]:
    """A column function from text to ``ids`` and ``offsets``, both as little-endian unsigned 32-bit integers.

    ``offsets`` are the places of the tokens' first bytes in the UTF-8 text. Null and empty
    texts have no tokens. Special tokens are never produced; their strings are ordinary text.
    """

    @F.pandas_udf("ids binary, offsets binary")
    def encoded(texts: pd.Series) -> pd.DataFrame:
        pairs = byte_pairs(path)
        ids = [x for block in text_blocks(texts) for x in pairs.encode(block)]
        return pd.DataFrame({"ids": [x.tobytes() for x in ids], "offsets": [pairs.offsets(x).tobytes() for x in ids]})

    return encoded


def decoder(path: str) -> Callable[[Column, Column], Column]:
    """A column function from ``ids`` and ``offsets`` to the UTF-8 bytes of the text; null gives null."""

    @F.pandas_udf("binary")
    def decoded(ids: pd.Series, offsets: pd.Series) -> pd.Series:
        pairs = byte_pairs(path)
        rows = zip(ids, offsets, strict=True)
        return pd.Series([x if x is None else pairs.decode(np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)) for x, y in rows], dtype=object)

    return decoded


def round_trip(documents: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``ids``, ``offsets`` and the ``decoded`` bytes of every document.

    As ``encoder`` and ``decoder`` give them, but in one pass that hands results on block by
    block, since tokens take more room than text.
    """

    def both(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = byte_pairs(path)
        for part in parts:
            first = 0
            for block in text_blocks(part["text"]):
                ids = pairs.encode(block)
                offsets = [pairs.offsets(x) for x in ids]
                found = {"ids": [x.tobytes() for x in ids], "offsets": [x.tobytes() for x in offsets]}
                found["decoded"] = [pairs.decode(x, y) for x, y in zip(ids, offsets, strict=True)]
                yield pd.DataFrame({"doc_id": part["doc_id"].iloc[first : first + len(block)].to_numpy(), **found})
                first += len(block)

    # Ids travel as text, because pandas rounds integers beside a missing one.
    texts = documents.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    found = texts.mapInPandas(both, "doc_id string, ids binary, offsets binary, decoded binary")
    return found.withColumn("doc_id", F.col("doc_id").cast(documents.schema["doc_id"].dataType))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the text decoded from them."""
    rows = round_trip(read(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    n_tokens = F.expr("octet_length(ids) div 4").alias("n_tokens")
    return rows.select("doc_id", n_tokens, F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
