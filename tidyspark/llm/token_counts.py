"""Token counts of documents under a SentencePiece BPE model, without building the tokens.

A text is cut into pre-tokens that no piece of the vocabulary crosses. New pre-tokens of a
batch are merged together as ragged arrays: in each round every pre-token merges its pair of
the best score, and what is left at the end is counted. Counts of pre-tokens are remembered.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyspark.llm.corpus import in_slices, read_documents, tokenizer_file

SPACE = "\u2581"  # stands for a space in pieces
REMEMBERED_PRE_TOKENS = 400_000
# Longer pre-tokens are rarely met again and would make the memory of a worker unbounded.
REMEMBERED_LENGTH = 64
UNKNOWN = (1 << 20) - 1  # symbol of characters outside the vocabulary
NO_PAIR = 1 << 40  # above every rank


class PieceCounter:
    """Counts tokens as the library's encoder does for a BPE model with byte fallback."""

    def __init__(self, model_file: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=model_file)
        self.normalize = model.normalize
        scores = {model.id_to_piece(i): model.get_score(i) for i in range(model.vocab_size())
                  if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        if any(SPACE in piece.lstrip(SPACE) for piece in scores):
            raise ValueError("pieces that go on after a space are not supported")
        ids = {piece: i for i, piece in enumerate(scores)}
        self.symbols = np.full(0x110000, UNKNOWN)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        # Rank 0 is the best score; pieces of equal score share a rank.
        rank_of = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        joins = sorted((ids[p[:i]] << 20 | ids[p[i:]], rank_of[score], ids[p])
                       for p, score in scores.items() for i in range(1, len(p))
                       if p[:i] in ids and p[i:] in ids)
        self.pair_keys, self.pair_ranks, self.pair_ids = np.array([*joins, (1 << 60, NO_PAIR, 0)]).T.copy()
        # Spaces go with the word after them. A long run of spaces is cut at the length of the
        # longest piece of spaces, where no piece crosses.
        run = max(len(p) for p in scores if not p.strip(SPACE))
        self.spaced = re.compile(
            f"{SPACE}{{{run}}}(?={SPACE}{{{2 * run}}})|{SPACE}*[^{SPACE}]+|{SPACE}+").findall
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        cuts = []
        for text in map(self.normalize, texts):
            if SPACE + SPACE in text or text[:1] != SPACE or text[-1:] == SPACE:
                cuts.append(self.spaced(text))
            else:
                cuts.append([SPACE + word for word in text[1:].split(SPACE)])
        words = set().union(*cuts)
        new = words - self.known.keys()
        if len(self.known) + len(new) > REMEMBERED_PRE_TOKENS:
            self.known, new = {}, words
        new = list(new)
        self.known.update(zip(new, self.merge(new)))
        counts = [sum(map(self.known.__getitem__, cut)) for cut in cuts]
        for word in new:
            if len(word) > REMEMBERED_LENGTH:
                del self.known[word]
        return counts

    def look(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece of each joined pair of symbols."""
        key = left << 20 | right
        at = np.searchsorted(self.pair_keys, key)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], NO_PAIR), self.pair_ids[at]

    def merge(self, words: list[str]) -> list[int]:
        """Number of tokens of each pre-token.

        One row for each symbol: the word it is in, its piece, the tokens it counts for, and
        the rank and piece of its pair with the next symbol. Each round merges, in every word
        at once, the pairs of the word's lowest rank, and drops the words that have none.
        """
        total = np.zeros(len(words), np.int64)
        code = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        symbol = self.symbols[code]
        utf8_size = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
        cost = np.where(symbol == UNKNOWN, utf8_size, 1)
        rank, joined = self.look(symbol, np.append(symbol[1:], UNKNOWN))
        rank[np.diff(word, append=-1) != 0] = NO_PAIR
        while len(word):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lengths = np.diff(starts, append=len(word))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            done = lowest == NO_PAIR
            if done.any():
                total += np.bincount(word[done], cost[done], len(words)).astype(np.int64)
                word, symbol, cost, rank, joined, lowest = (
                    x[~done] for x in (word, symbol, cost, rank, joined, lowest))
                if not len(word):
                    break
            at = self.together(np.flatnonzero(rank == lowest), word, symbol, rank, joined)
            symbol[at], cost[at] = joined[at], 1
            keep = np.ones(len(word), bool)
            keep[at + 1] = False
            at = (np.cumsum(keep) - 1)[at]
            word, symbol, cost, rank, joined = (x[keep] for x in (word, symbol, cost, rank, joined))
            changed = np.union1d(at, at[at > 0] - 1)
            following = np.minimum(changed + 1, len(word) - 1)
            rank[changed], joined[changed] = self.look(symbol[changed], symbol[following])
            last = (changed + 1 == len(word)) | (word[following] != word[changed])
            rank[changed[last]] = NO_PAIR
        return total.tolist()

    def together(self, at: np.ndarray, word: np.ndarray, symbol: np.ndarray, rank: np.ndarray,
                 joined: np.ndarray) -> np.ndarray:
        """Those of the lowest pairs ``at`` that can merge in one round with the same result as
        one after the other: of overlapping pairs every second one, and only the leftmost pair
        of a word if merging it could make a pair that goes before the others."""
        if len(at) < 2 or not (word[at[1:]] == word[at[:-1]]).any():
            return at
        run_starts = np.flatnonzero(np.diff(at, prepend=-9) != 1)
        nth = np.arange(len(at)) - np.repeat(run_starts, np.diff(run_starts, append=len(at)))
        at = at[nth % 2 == 0]
        owner = word[at]
        several = np.bincount(owner)[owner] > 1
        some = at[several]
        new, before, after = joined[some], np.maximum(some - 1, 0), np.minimum(some + 2, len(word) - 1)
        urgent = np.minimum.reduce([self.look(new, symbol[after])[0], self.look(symbol[before], new)[0],
                                    self.look(new, new)[0]]) <= rank[some]
        held = np.isin(owner, word[some[urgent]])
        first = np.diff(owner, prepend=-1) != 0
        return at[first | ~held]


@functools.lru_cache(maxsize=2)
def _counter(model_file: bytes) -> PieceCounter:
    """One counter for each worker process and model, kept between tasks."""
    return PieceCounter(model_file)


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``docs``.

    Null and empty texts have no bytes and no tokens. Rows are counted one by one, so repeated
    rows and null ids stay as they are; only ``doc_id`` and ``text`` are read. The model file
    (half a megabyte) is read once and sent to the executors.
    """
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model.value)
        for batch in in_slices(batches):
            counts = counter.count([text or "" for text in batch.column(1).to_pylist()])
            size = pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
            yield pa.record_batch([batch.column(0), size, pa.array(counts, pa.int64())],
                                  ["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count_batches, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str, context_length: int = 4096) -> DataFrame:
    """Token counts of all documents, marking those too long for ``context_length`` tokens."""
    counts = count_tokens(read_documents(spark, tables_dir), tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > context_length)
