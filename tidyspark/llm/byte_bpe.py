"""Byte-level BPE encoding and decoding from a file of token ranks.

A text is cut into pre-tokens by a split pattern and each pre-token is merged on its own:
again and again the adjacent pair whose joined bytes have the lowest rank becomes one token,
the leftmost first. Words repeat a lot, so texts are cut into chunks of about a word and only
the distinct chunks of a batch are merged.

Short pre-tokens are merged together, as columns of a matrix. For a long one the next pair comes
from a queue with one bucket for each rank and a two-level bitmap of the buckets in use, so a
merge costs the same in a pre-token of a thousand bytes or of a million.
"""

from __future__ import annotations

import base64
import functools
import itertools
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyspark.llm.corpus import contents, cut_at, in_slices, joined, read_documents, tokenizer_file

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LETTERS = r"^ ?\p{L}+$"  # one pre-token
SHORT_SIZES = (8, 16, 32, 64, 128, 256)  # bytes; longer pre-tokens are merged one by one
MATRIX_CELLS = 1 << 20
NO_PAIR = (1 << 32) - 1  # above every rank and row

# Kinds of bytes. Those of kind 0 belong to longer characters or are white space only to some.
LETTER, DIGIT, MARK, SPACE = 1, 2, 3, 4
KINDS = np.array([SPACE if b in b" \t\n\v\f\r" else 0 if b > 127 or 28 <= b < 32 else DIGIT if chr(b).isdigit()
                  else LETTER if chr(b).isalpha() else MARK for b in range(256)], np.uint8)
# Characters that begin with these two bytes may be white space.
WIDE_SPACES = np.array([0xC285, 0xC2A0, 0xE19A, 0xE280, 0xE281, 0xE380], np.uint16)


def chunks_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Chunks of the binary ``texts``, one after another, and where those of each text begin.

    Texts are only cut where a pre-token begins whatever stands around it: before a space that a
    visible character follows, and between ASCII characters of two kinds if the first is visible
    and no apostrophe, which could begin a pre-token with letters.
    """
    offsets, data = contents(texts)
    code = np.frombuffer(data, np.uint8)
    kind = KINDS[code]
    cut = np.zeros(len(code) + 1, bool)
    spaces = np.flatnonzero(code[:-2] == 32)
    follows = code[spaces + 1]
    wide = follows.astype(np.uint16) << 8 | code[spaces + 2]
    cut[spaces] = np.where(follows < 128, KINDS[follows] % SPACE > 0, ~np.isin(wide, WIDE_SPACES))
    cut[offsets[1:] - 1] = False  # nothing follows the last character of a text
    left, right = kind[:-1], kind[1:]
    cut[1:-1] |= (left % SPACE > 0) & (right > 0) & (left != right) & (code[:-1] != ord("'"))
    cut[offsets] = True
    bounds = np.flatnonzero(cut)
    return cut_at(bounds, data), np.searchsorted(bounds, offsets)


class RankQueue:
    """Buckets of pairs waiting to be merged, one for each merge rank.

    Bit ``r & 255`` of ``groups[r >> 8]`` says that bucket ``r`` isn't empty, and bit ``g`` of
    ``summary`` that ``groups[g]`` isn't 0, so two find-first-set steps lead to the lowest
    rank. Pairs that a merge has changed stay in their buckets; the caller skips them.
    """

    def __init__(self) -> None:
        self.summary = 0
        self.groups = [0] * 256
        self.buckets: dict[int, list] = {}

    def push(self, rank: int, pairs) -> None:
        bucket = self.buckets.setdefault(rank, [])
        if not bucket:
            self.groups[rank >> 8] |= 1 << (rank & 255)
            self.summary |= 1 << (rank >> 8)
        bucket.append(pairs)

    def lowest(self) -> int:
        group = (self.summary & -self.summary).bit_length() - 1
        bits = self.groups[group]
        return (group << 8) + (bits & -bits).bit_length() - 1

    def pop(self) -> tuple[int, list]:
        """The lowest rank and everything in its bucket."""
        rank = self.lowest()
        self.groups[rank >> 8] &= ~(1 << (rank & 255))
        if not self.groups[rank >> 8]:
            self.summary &= self.summary - 1
        return rank, self.buckets.pop(rank)


class ByteBpe:
    """Encoder and decoder for one file of ranks (lines of a base64 token and its rank)."""

    def __init__(self, rank_file: bytes):
        pairs = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        if max(self.ranks.values()) >= 1 << 16:
            raise ValueError("ranks of 65536 and above are not supported")
        tokens = {rank: token for token, rank in self.ranks.items()}
        self.tokens = pa.array([tokens.get(rank, b"") for rank in range(max(tokens) + 1)], pa.binary())
        self.pre_tokens = regex.compile(SPLIT_PATTERN).findall
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)])
        # Every pair of tokens that joins to a token, as left << 16 | right, with that token.
        joins = sorted((self.ranks[t[:i]] << 16 | self.ranks[t[i:]], rank)
                       for t, rank in self.ranks.items() for i in range(1, len(t))
                       if t[:i] in self.ranks and t[i:] in self.ranks)
        self.pair_keys, self.pair_ranks = np.array([*joins, (1 << 40, 0)]).T.copy()

    def encode(self, texts: pa.Array) -> pa.Array:
        """The token ids of each of the binary ``texts`` as little-endian unsigned 32-bit integers."""
        chunks, begins = chunks_of(texts)
        chunks = chunks.dictionary_encode()
        distinct = chunks.dictionary.cast(pa.string())
        mixed = ~pc.match_substring_regex(distinct, LETTERS).to_numpy(zero_copy_only=False)
        parts = [self.pre_tokens(chunk) for chunk in distinct.filter(pa.array(mixed)).to_pylist()]
        counts = np.ones(len(distinct), np.int64)
        counts[mixed] = [*map(len, parts)]
        # Each chunk's pre-tokens in its place: the chunk itself, or its parts, which follow the chunks.
        places = np.repeat(np.arange(len(distinct)), counts)
        places[np.repeat(mixed, counts)] = len(distinct) + np.arange(counts[mixed].sum())
        parts = pa.array(list(itertools.chain.from_iterable(parts)), pa.string())
        pre_tokens = pa.concat_arrays([distinct, parts]).take(pa.array(places)).cast(pa.binary())
        ids = joined(self.merge_all(pre_tokens), np.append(0, np.cumsum(counts)))
        return joined(ids.take(chunks.indices), begins)

    def decode(self, ids: pa.Array) -> pa.Array:
        offsets, data = contents(ids)
        return joined(self.tokens.take(pa.array(np.frombuffer(data, "<u4"))), offsets // 4)

    def merge_all(self, pre_tokens: pa.Array) -> pa.Array:
        """Token ids of each pre-token. One that is a token itself isn't merged."""
        token = pc.index_in(pre_tokens, self.tokens)
        sizes = np.where(token.is_valid(), 0, pc.binary_length(pre_tokens))
        rows = [np.flatnonzero(sizes == 0)]
        ids = [cut_at(4 * np.arange(len(rows[0]) + 1), token.drop_null().to_numpy().astype("<u4"))]
        for least, most in itertools.pairwise((0, *SHORT_SIZES)):
            fitting = np.flatnonzero((sizes > least) & (sizes <= most))
            for i in range(0, len(fitting), MATRIX_CELLS // most):
                rows.append(fitting[i:i + MATRIX_CELLS // most])
                ids.append(self.merge_short(pre_tokens.take(pa.array(rows[-1])), most))
        rows.append(np.flatnonzero(sizes > SHORT_SIZES[-1]))
        ids.append(pa.array([self.merge_long(p) for p in pre_tokens.take(pa.array(rows[-1])).to_pylist()], pa.binary()))
        return pa.concat_arrays(ids).take(pa.array(np.argsort(np.concatenate(rows))))

    def merge_long(self, data: bytes) -> bytes:
        """Token ids of one pre-token of any length.

        The symbols are a linked list over byte positions: ``after[p]`` is where the symbol
        that starts at ``p`` ends and the next one starts. ``waiting[p]`` is the rank that the
        pair starting at ``p`` has now; queue entries that differ from it are stale.
        """
        size, ranks, queue = len(data), self.ranks, RankQueue()
        after, before = list(range(1, size + 2)), list(range(-1, size))
        waiting: list[int | None] = [None] * size

        def look(p: int) -> None:
            end = after[p]
            waiting[p] = ranks.get(data[p:after[end]]) if end < size else None
            if waiting[p] is not None:
                queue.push(waiting[p], p)

        for p in range(size):
            look(p)
        while queue.summary:
            rank, positions = queue.pop()
            positions.sort()
            for i, p in enumerate(positions):
                if waiting[p] != rank:
                    continue
                middle = after[p]
                after[p] = end = after[middle]
                before[end] = p
                waiting[middle] = None
                look(p)
                if before[p] >= 0:
                    look(before[p])
                if queue.summary and queue.lowest() < rank:  # the merge made a more urgent pair
                    for other in positions[i + 1:]:
                        queue.push(rank, other)
                    break
        ids, p = [], 0
        while p < size:
            ids.append(ranks[data[p:after[p]]])
            p = after[p]
        return struct.pack(f"<{len(ids)}I", *ids)

    def merge_short(self, words: pa.Array, size: int) -> pa.Array:
        """Token ids of many pre-tokens of up to ``size`` bytes. Each is a column of a matrix, whose
        symbols are a linked list. In each step every column merges its leftmost pair of the lowest
        rank, which is the least of its ``pairs``: rank and row as one number."""
        offsets, data = contents(words)
        shape = (size + 2, len(words))  # with a border above and below
        symbols = np.full(shape, -1)
        symbols[1:-1].T[np.arange(size) < np.diff(offsets)[:, None]] = self.byte_ids[np.frombuffer(data, np.uint8)]
        cells = np.arange(symbols.size)
        after, before = cells + len(words), cells - len(words)
        symbol, pairs = symbols.reshape(-1), np.full(shape, NO_PAIR, np.uint32)
        pair = pairs.reshape(-1)

        def look(left: np.ndarray, right: np.ndarray) -> None:
            key = symbol[left] << 16 | symbol[right]  # below 0 beside a border
            at = np.searchsorted(self.pair_keys, key)
            pair[left] = np.where(self.pair_keys[at] == key, self.pair_ranks[at] << 9 | left // len(words), NO_PAIR)

        starts = np.flatnonzero(symbol[:-len(words)] >= 0)
        look(starts, after[starts])
        while len(column := np.flatnonzero((lowest := pairs.min(axis=0)) < NO_PAIR)):
            lowest = lowest[column].astype(np.int64)
            p = (lowest & 511) * len(words) + column
            middle = after[p]
            end = after[middle]
            symbol[p], symbol[middle], pair[middle] = lowest >> 9, -1, NO_PAIR
            after[p], before[end] = end, p
            look(p, end)
            look(before[p], p)
        symbols = symbols[1:-1].T
        alive = symbols >= 0
        return cut_at(4 * np.append(0, np.cumsum(alive.sum(axis=1))), symbols[alive].astype("<u4"))


@functools.lru_cache(maxsize=2)
def _codec(rank_file: bytes) -> ByteBpe:
    """One codec for each worker process and vocabulary, kept between tasks."""
    return ByteBpe(rank_file)


def _read_ranks(spark: SparkSession, path: str):
    """The rank file (about a megabyte) is read once and sent to the executors, which need
    not have it on their disks."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every row of ``docs``.

    ``token_ids`` is binary: the ids as little-endian unsigned 32-bit integers. A null or
    empty text has no tokens. Rows are encoded one by one, so repeated rows and null ids stay
    as they are, and columns other than ``doc_id`` and ``text`` play no part.
    """
    ranks = _read_ranks(docs.sparkSession, ranks_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks.value)
        for batch in in_slices(batches):
            ids = codec.encode(pc.fill_null(batch.column(1).cast(pa.binary()), b""))
            yield pa.record_batch([batch.column(0), ids], ["doc_id", "token_ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode_batches, "doc_id long, token_ids binary")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``token_ids``) with ``decoded``, the bytes the ids stand for.
    Null ids decode to no bytes."""
    ranks = _read_ranks(encoded.sparkSession, ranks_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks.value)
        for batch in in_slices(batches):
            decoded = codec.decode(pc.fill_null(batch.column(1).cast(pa.binary()), b""))
            yield pa.record_batch([*batch.columns, decoded], ["doc_id", "token_ids", "decoded"])

    return encoded.select("doc_id", "token_ids").mapInArrow(
        decode_batches, "doc_id long, token_ids binary, decoded binary")


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Number of tokens of each document and digests of its ids and of the text they decode
    to, which show whether two tokenisations agree without comparing the tokens."""
    coded = decode(encode(docs, ranks_path), ranks_path)
    return coded.select(
        "doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of all documents under the multilingual byte vocabulary."""
    return token_digests(read_documents(spark, tables_dir),
                         tokenizer_file("byte_bpe_multi_50k.tiktoken"))
