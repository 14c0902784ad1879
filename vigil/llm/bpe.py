"""Byte-level BPE encoding and decoding.

A text is split by a pattern into pieces, and each piece's UTF-8 bytes are
merged by the ranks of a vocabulary.  Pieces of about the same length share a
padded numpy matrix of token ids.  In every round each row merges its leftmost
pair of least rank, which one hashed lookup finds for all rows at once; rows
without a pair left leave the matrix.  Words repeat, so every task keeps a
bounded memory of pieces it has encoded.

Token ids are kept packed as little-endian unsigned 32-bit integers, the form
in which training corpora are usually stored.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters that the ``regex`` library calls letters or digits because it knows a later Unicode
#: version than the tokenizers these vocabularies come from.  To those they are neither.
LATER_CHARACTERS = (
    "\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1"
    "\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee"
    "\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f"
    "\U00012550-\U00012686\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6"
    "\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20\U00018d80-\U00018df2"
    "\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6"
    "\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed"
    "\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead"
    "\U000323b0-\U00033479\U0003d000-\U0003fc3f"
)

NO_RANK = np.int64(2**62)
#: Pieces of more bytes are merged one by one with a heap, whose cost does not grow with the square.
LONGEST_ROW = 256
#: Cells of a padded matrix, pieces held at a time, and encoded pieces a task remembers.
MATRIX_CELLS = 1 << 20
PIECES_AT_ONCE = 500_000
REMEMBERED_PIECES = 300_000


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: a base64 token and its rank on each line.

    Spark reads the file, so it may lie in any store the cluster can reach."""
    lines = (r["value"].split() for r in spark.read.text(path).collect())
    return {base64.b64decode(parts[0]): int(parts[1]) for parts in lines if len(parts) == 2}


class PairRanks:
    """Rank of each pair of token ids whose joined bytes are a token, in an
    open-addressing hash table that is searched for many pairs at once."""

    def __init__(self, keys: np.ndarray, ranks: np.ndarray):
        self.keys, self.ranks, self.bits = keys, ranks, len(keys).bit_length() - 1

    @staticmethod
    def of(ranks: dict[bytes, int]) -> PairRanks:
        pairs = [(ranks[token[:i]], ranks[token[i:]], rank) for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        left, right, rank = np.array(pairs, dtype=np.int64).reshape(-1, 3).T
        keys, size = (left << 32) | right, 1 << max(4, (2 * len(pairs)).bit_length())
        table = PairRanks(np.full(size, -1, dtype=np.int64), np.full(size, NO_RANK, dtype=np.int64))
        slots, waiting = table._slots(keys), np.arange(len(keys))
        while len(waiting):
            free = waiting[table.keys[slots[waiting]] == -1]
            placed = free[np.unique(slots[free], return_index=True)[1]]
            table.keys[slots[placed]], table.ranks[slots[placed]] = keys[placed], rank[placed]
            waiting = np.setdiff1d(waiting, placed, assume_unique=True)
            slots[waiting] = (slots[waiting] + 1) & (size - 1)
        return table

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the pairs, :data:`NO_RANK` where they don't join or an id is negative."""
        keys = (left << 32) | right
        slots = self._slots(keys)
        found = self.keys[slots]
        out = np.where(found == keys, self.ranks[slots], NO_RANK)
        open_ = np.flatnonzero((found != keys) & (found != -1))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & (len(self.keys) - 1)
            found = self.keys[slots[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.ranks[slots[open_[hit]]]
            open_ = open_[~hit & (found != -1)]
        return np.where((left < 0) | (right < 0), NO_RANK, out)


def merge_rows(ids: np.ndarray, pair_ranks: PairRanks) -> np.ndarray:
    """Merges every row of a matrix of byte ids, padded with -1, to its tokens."""
    out = np.full_like(ids, -1)
    row = np.arange(len(ids))
    ranks = pair_ranks(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
    while len(row):
        at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(row), dtype=np.int64)
        least = ranks[np.arange(len(row)), at] if ranks.shape[1] else np.full(len(row), NO_RANK)
        live = least < NO_RANK
        if not live.all():
            out[row[~live], :ids.shape[1]] = ids[~live]
            ids, ranks, row, at, least = ids[live], ranks[live], row[live], at[live], least[live]
            if not len(row):
                break
        each, width = np.arange(len(row)), ids.shape[1]
        keep = np.arange(width - 1) + (np.arange(width - 1) > at[:, None])
        ids = np.take_along_axis(ids, keep, axis=1)
        ids[each, at] = least
        ranks = np.take_along_axis(ranks, keep[:, :-1], axis=1)
        for shift in (-1, 0):  # only the pairs around the new token have changed
            some = each[(at + shift >= 0) & (at + shift < width - 2)]
            place = at[some] + shift
            ranks[some, place] = pair_ranks(ids[some, place], ids[some, place + 1])
    return out


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The tokens of one long piece, from a heap of its pairs."""
    after, before, end = list(range(1, len(piece) + 1)), list(range(-1, len(piece) - 1)), len(piece)
    stop = list(range(1, len(piece) + 1))  # where the token that starts here ends; 0 once it is merged away

    def pair(i: int) -> tuple[int, int, int] | None:
        j = after[i]
        rank = ranks.get(piece[i:stop[j]]) if j < end else None
        return None if rank is None else (rank, i, stop[j])

    heap = [p for p in map(pair, range(end)) if p]
    heapq.heapify(heap)
    while heap:
        _, i, until = heapq.heappop(heap)
        j = after[i]
        if not stop[i] or j >= end or stop[j] != until:
            continue
        stop[i], stop[j], after[i] = until, 0, after[j]
        if after[j] < end:
            before[after[j]] = i
        for k in (before[i], i):
            if k >= 0 and (p := pair(k)):
                heapq.heappush(heap, p)
    return [ranks[piece[i:s]] for i, s in enumerate(stop) if s]


def encode_pieces(pieces: Iterable[str], ranks: dict[bytes, int], pair_ranks: PairRanks) -> dict[str, bytes]:
    """The packed token ids of each piece."""
    out, buckets = {}, {}
    byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
    for piece in pieces:
        raw = piece.encode("utf-8", "surrogatepass")
        if raw in ranks:
            out[piece] = ranks[raw].to_bytes(4, "little")
        elif len(raw) > LONGEST_ROW:
            out[piece] = np.array(merge_long(raw, ranks), dtype="<u4").tobytes()
        else:
            buckets.setdefault((len(raw) + 3) // 4 * 4, []).append((piece, raw))
    for width, members in buckets.items():
        for start in range(0, len(members), step := max(1, MATRIX_CELLS // width)):
            some = members[start:start + step]
            flat = np.frombuffer(b"".join(raw.ljust(width, b"\0") for _, raw in some), dtype=np.uint8)
            ids = byte_ids[flat].reshape(-1, width)
            ids[np.arange(width) >= np.array([len(raw) for _, raw in some])[:, None]] = -1
            tokens = merge_rows(ids, pair_ranks)
            packed, at = tokens[tokens >= 0].astype("<u4").tobytes(), 0
            for (piece, _), size in zip(some, (4 * (tokens >= 0).sum(axis=1)).tolist()):
                out[piece] = packed[at:at + size]
                at += size
    return out


def _splitters() -> tuple:
    """The plain pattern, one that finds later characters, and the pattern for texts with such."""
    later = f"[{LATER_CHARACTERS}]"
    known = (SPLIT_PATTERN.replace(r"[^\s\p{L}\p{N}]+", rf"(?:[^\s\p{{L}}\p{{N}}]|{later})+")
             .replace(r" ?\p{L}+", rf" ?(?:(?!{later})\p{{L}})+").replace(r" ?\p{N}+", rf" ?(?:(?!{later})\p{{N}})+"))
    return regex.compile(SPLIT_PATTERN), regex.compile(later), regex.compile(known)


def _encoder(shipped):
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ranks, pair_ranks = shipped.value[0], PairRanks(*shipped.value[1:])
        plain, later, known = _splitters()
        beyond = regex.compile("[\u0558-\U0010ffff]")  # finds at once the few texts worth a closer look
        memory: dict[str, bytes] = {}

        def pattern(text: str):
            return known if beyond.search(text) and later.search(text) else plain

        def packed(split: list[list[str]]) -> list[bytes]:
            """Packed ids of lists of pieces, whose new pieces share matrices."""
            new = set().union(*split).difference(memory)
            if len(memory) + len(new) > REMEMBERED_PIECES:
                memory.clear()
                new = set().union(*split)
            memory.update(encode_pieces(new, ranks, pair_ranks))
            return [b"".join(map(memory.__getitem__, pieces)) for pieces in split]

        def of_group(texts: list[str]) -> list[bytes]:
            return packed([pattern(t).findall(t) for t in texts])

        def of_long(text: str) -> bytes:
            found = (m.group() for m in pattern(text).finditer(text))
            return b"".join(iter(lambda: packed([list(islice(found, PIECES_AT_ONCE))])[0], b""))

        for texts in batches:
            out, group, held = [], [], 0
            for text in texts:
                text = text if isinstance(text, str) else ""
                if len(text) > PIECES_AT_ONCE or held + len(text) > PIECES_AT_ONCE:
                    out += of_group(group)
                    group, held = [], 0
                if len(text) > PIECES_AT_ONCE:
                    out.append(of_long(text))
                else:
                    group.append(text)
                    held += len(text)
            yield pd.Series(out + of_group(group), dtype=object)

    return encode


def _decoder(shipped):
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        token = {i: raw for raw, i in shipped.value[0].items()}
        for rows in batches:
            out = []
            for ids in rows:
                try:
                    out.append(None if ids is None else b"".join(
                        map(token.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())))
                except (KeyError, ValueError):
                    out.append(None)
            yield pd.Series(out, dtype=object)

    return decode


class ByteBpe:
    """A vocabulary shipped once to every executor, and its two functions of columns."""

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]):
        if missing := [b for b in range(256) if bytes([b]) not in ranks]:
            raise ValueError(f"the vocabulary lacks {len(missing)} single bytes")
        pair_ranks = PairRanks.of(ranks)
        shipped = spark.sparkContext.broadcast((ranks, pair_ranks.keys, pair_ranks.ranks))
        self._encode = F.pandas_udf(_encoder(shipped), "binary")
        self._decode = F.pandas_udf(_decoder(shipped), "binary")

    def encode(self, text: Column) -> Column:
        """Packed token ids of a text; none for a null or empty one."""
        return self._encode(text)

    def decode(self, token_ids: Column) -> Column:
        """The bytes that packed ids stand for; null for null, cut or unknown ids."""
        return self._decode(token_ids)


def encode_texts(texts: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """Adds ``token_ids`` (packed) and ``n_tokens``, which replace columns of those names.

    A null text counts as empty.  Texts of any length are encoded whole, and
    repeated rows get equal ids.  Nothing is exchanged between tasks."""
    coded = texts.withColumn("token_ids", ByteBpe(texts.sparkSession, ranks).encode(F.col(text)))
    return coded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def decode_ids(coded: DataFrame, ranks: dict[bytes, int], token_ids: str = "token_ids") -> DataFrame:
    """Adds ``decoded``, the bytes of the packed ids in a column."""
    return coded.withColumn("decoded", ByteBpe(coded.sparkSession, ranks).decode(F.col(token_ids)))
