"""Phrases whose words occur together much more often than chance, by language.

Texts are parsed into overlapping chunks that begin at words chosen by their own letters, so equal
passages give equal chunks wherever they stand. The distinct chunks with their frequencies make a
dictionary, and phrases are counted in it instead of in the texts. A chunk goes on for a few words
after the next one begins, so that every phrase lies whole in the chunk in which it starts, and is
counted only there.

Counting is exact. Before phrases are counted, those with a rare pair of words are ruled out by a
bit field of fixed size; a phrase that it lets through by mistake is counted and found to be rare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyspark.llm.corpus import SLICE_BYTES, contents, cut_at, in_slices, joined, read_documents, settled

LONGEST = 5  # words in a phrase
LEAST_COUNT = 100
PHRASES = 2000  # reported for each language
NO_LANGUAGE = "und"
CHUNK_WORDS = 32  # about every 32nd word begins a chunk
MOST_CHUNK_WORDS = 64
FIELD_BITS = 1 << 26
MIX = np.uint64(0x9E3779B97F4A7C15)  # odd multiplier of the hash function

# Bytes of a text: A-Z to lower case, what ends a piece to a line break, tabs to spaces.
BYTES = bytes(10 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
CHUNK_TYPE = "lang string, chunk string, own int, times long"
PHRASE_TYPE = "lang string, phrase string, a long"


class Words:
    """The words of lines that all end with a line break. Words are runs of bytes between spaces."""

    def __init__(self, lines: bytes | pa.Buffer):
        code = np.frombuffer(lines, np.uint8)
        breaks = code == 10
        between = breaks | (code == 32)
        edges = np.flatnonzero(np.diff(between, prepend=True))
        self.starts, self.ends = edges[::2], edges[1::2]
        # Each word with a space after it; what else is between words takes the odd places.
        bounds = np.append(edges, len(code))
        bounds[1::2] += 1
        self.spaced = cut_at(bounds, np.where(breaks, np.uint8(32), code)).take(pa.array(np.arange(0, len(edges), 2)))
        # The first word after each word that is on another line.
        first = np.unique(np.append(0, np.searchsorted(self.starts, np.flatnonzero(breaks))))
        self.line_starts = first = first[first < len(self.starts)]
        self.line_end = np.repeat(np.append(first, len(self.starts))[1:], np.diff(first, append=len(self.starts)))

    def texts(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        """The text from each word of ``first`` to that of ``last``."""
        bounds = np.append(0, np.cumsum(last - first + 1))
        words = np.repeat(first - bounds[:-1], last - first + 1) + np.arange(bounds[-1])
        return without_space(joined(self.spaced.take(pa.array(words)), bounds))


def without_space(spaced: pa.Array) -> pa.Array:
    return pc.ascii_rtrim(spaced.cast(pa.string()), " ")


def chunks_of(texts: list[bytes]) -> pa.Table:
    """Distinct ``chunk``, ``own`` (how many phrases start in it) and ``times`` in ``texts``."""
    lines = b"\n".join([*texts, b""]).translate(BYTES)
    words = Words(lines)
    sums = np.append(0, np.cumsum(np.frombuffer(lines, np.uint8), dtype=np.int64))
    begins = (sums[words.ends] - sums[words.starts]) % CHUNK_WORDS == 0
    begins[words.line_starts] = True
    # Where no word begins a chunk for long, one begins at a fixed distance.
    at = np.flatnonzero(begins)
    gone = np.arange(len(begins)) - np.repeat(at, np.diff(at, append=len(begins)))
    at = np.flatnonzero(gone % MOST_CHUNK_WORDS == 0)
    following = np.append(at, len(begins))[1:]
    last = np.minimum(following + LONGEST - 1, words.line_end[at]) - 1
    table = pa.table({"chunk": words.texts(at, last), "own": pa.array(following - at, pa.int32())})
    return table.group_by(["chunk", "own"]).aggregate([([], "count_all")])


def dictionary(docs: DataFrame) -> DataFrame:
    """The chunks of all texts by language, each with its frequency."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            for lang in pc.unique(batch.column(0)).to_pylist():
                texts = batch.column(1).filter(pc.equal(batch.column(0), lang)).cast(pa.binary()).to_pylist()
                found = chunks_of(texts).combine_chunks()
                for part in found.to_batches():
                    yield pa.record_batch([pa.array([lang] * len(part), pa.string()), part["chunk"], part["own"],
                                           part["count_all"]], ["lang", "chunk", "own", "times"])

    texts = docs.filter("text is not null").select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    return texts.mapInArrow(parse, CHUNK_TYPE).groupBy("lang", "chunk", "own").agg(F.sum("times").alias("times"))


def hashes(lang: str, words: pa.Array) -> np.ndarray:
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False)) ^ pd.util.hash_array(np.array([lang], object))[0]


class Chunks(Words):
    """The words of chunks of one language as numbers (``code``, places in ``kinds``), with the
    frequency of the chunk of each and whether phrases that start there count (``own``)."""

    def __init__(self, rows: pa.RecordBatch):
        super().__init__(contents(pc.binary_join_element_wise(rows["chunk"], "\n", "").cast(pa.binary()))[1])
        self.every = np.arange(len(self.starts))
        lengths = np.diff(self.line_starts, append=len(self.starts))
        place = self.every - np.repeat(self.line_starts, lengths)
        self.own = place < np.repeat(rows["own"].to_numpy(), lengths)
        self.times = np.repeat(rows["times"].to_numpy(), lengths)
        coded = self.spaced.dictionary_encode()
        self.code, self.kinds = coded.indices.to_numpy().astype(np.int64), without_space(coded.dictionary)

    def pairs(self, lang: str) -> np.ndarray:
        """Slots of the pairs that start at each word. Those of last words in a chunk mean nothing."""
        keys = hashes(lang, self.kinds)[self.code]
        return slots((keys * MIX) ^ (np.roll(keys, -1) + (keys >> np.uint64(29))))

    def counted(self, lang: str, at: np.ndarray, group: np.ndarray, size: int) -> pa.RecordBatch:
        """Frequency of each ``group`` (small numbers) of equal phrases of ``size`` words, which start
        at the words ``at``."""
        at, group = at[self.own[at]], group[self.own[at]]
        total = summed(group, self.times[at])
        some = np.zeros(len(total), np.int64)
        some[group] = at
        found = np.flatnonzero(total)
        texts = self.texts(some[found], some[found] + size - 1)
        return pa.record_batch([pa.array([lang] * len(texts), pa.string()), texts, pa.array(total[found])], ["lang", "phrase", "a"])


def summed(group: np.ndarray, times: np.ndarray) -> np.ndarray:
    """The sum of ``times`` by ``group``."""
    total = np.zeros(group.max(initial=-1) + 1, np.int64)
    np.add.at(total, group, times)
    return total


def slots(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(7)) % np.uint64(FIELD_BITS)


def marked(field: np.ndarray, slot: np.ndarray) -> np.ndarray:
    return (field[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) > 0


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Small batches joined to about ``SLICE_BYTES``, so that more of what is equal is counted at once."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch.nbytes
        if size >= SLICE_BYTES:
            yield pa.concat_batches(waiting)
            waiting, size = [], 0
    if waiting:
        yield pa.concat_batches(waiting)


def by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in in_slices(gathered(batches)):
        for lang in pc.unique(batch["lang"]).to_pylist():
            yield lang, batch.filter(pc.equal(batch["lang"], lang))


def frequent_words(chunks: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase`` (one word) and ``a``, its frequency, of words found ``least`` times or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, rows in by_language(batches):
            words = Chunks(rows)
            yield words.counted(lang, words.every, words.code, 1)

    found = chunks.mapInArrow(count, PHRASE_TYPE).groupBy("lang", "phrase").agg(F.sum("a").alias("a"))
    return settled(found.filter(F.col("a") >= least))


def frequent_phrases(chunks: DataFrame, pair_field: np.ndarray, least: int) -> DataFrame:
    """As ``frequent_words``, for phrases of two words and more. All pairs in them are in the field."""
    shared = chunks.sparkSession.sparkContext.broadcast(pair_field)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, rows in by_language(batches):
            words = Chunks(rows)
            likely = marked(shared.value, words.pairs(lang))
            group, at = words.code, words.every
            for size in range(2, LONGEST + 1):
                # The phrases of one word less, as numbers, that go on with a likely pair.
                further = at + size - 1 < words.line_end[at]
                further[further] = likely[at[further] + size - 2]
                at = at[further]
                group, _ = pd.factorize(group[further] * len(words.kinds) + words.code[at + size - 1])
                yield words.counted(lang, at, group, size)

    found = chunks.mapInArrow(count, PHRASE_TYPE).groupBy("lang", "phrase").agg(F.sum("a").alias("a"))
    return settled(found.filter(F.col("a") >= least))


def bit_field(found: DataFrame) -> np.ndarray:
    """A field with the bits of all ``slot`` of ``found`` set. Its size doesn't depend on their number."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("slot").bitwiseAND(63).cast("int"))
    rows = (found.groupBy(F.shiftright("slot", 6).alias("place")).agg(F.bit_or(bit).alias("bits"))).toPandas()
    field = np.zeros(FIELD_BITS // 64, np.uint64)
    field[rows["place"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return field


def likely_pairs(chunks: DataFrame, words: DataFrame, least: int) -> np.ndarray:
    """A field that marks all pairs of ``words`` found ``least`` times or more. Pairs are counted by slot,
    so their texts don't move; a slot may be marked for several rare pairs together."""

    def word_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, rows in by_language(batches):
            yield pa.record_batch([pa.array(slots(hashes(lang, rows["chunk"])).astype(np.int64))], ["slot"])

    named = words.select("lang", F.col("phrase").alias("chunk"))
    shared = chunks.sparkSession.sparkContext.broadcast(bit_field(named.mapInArrow(word_slots, "slot long")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, rows in by_language(batches):
            words = Chunks(rows)
            frequent = marked(shared.value, slots(hashes(lang, words.kinds)))[words.code]
            starts = words.own & frequent & np.roll(frequent, -1) & (words.every + 1 < words.line_end)
            group, slot = pd.factorize(words.pairs(lang)[starts].astype(np.int64))
            yield pa.record_batch([pa.array(slot), pa.array(summed(group, words.times[starts]))], ["slot", "n"])

    found = chunks.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    return bit_field(found.filter(F.col("n") >= least))


def part_of(words: Column, start: Column | int, size: Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def scored(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Phrases of two and more words with the score of their weakest cut: ``l`` and ``r`` are the
    frequencies of the words before and after it, ``n`` counts all words of the language."""
    words = F.split("phrase", " ")
    cuts = (phrases.withColumn("words", words).filter(F.size("words") > 1)
            .withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
            .select("lang", "phrase", "a", "k", part_of(F.col("words"), 1, F.col("k")).alias("left"),
                    part_of(F.col("words"), F.col("k") + 1, F.size("words") - F.col("k")).alias("right")))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("a").alias(count)), ["lang", side])
    exact = lambda c: F.col(c).cast("decimal(16,0)")
    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * (exact("a") * exact("n")), exact("l") * exact("r"))
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r", "n")).alias("cut")
    return cuts.join(totals, "lang").groupBy("lang", "phrase", "a").agg(weakest).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.n", "cut.score")


def inside_longer(phrases: DataFrame) -> DataFrame:
    """The phrases that lie inside a longer frequent one, with the frequency ``longer`` of the most
    frequent such phrase."""
    words = phrases.withColumn("words", F.split("phrase", " ")).filter(F.size("words") > 2)
    return (words.withColumn("size", F.explode(F.sequence(F.lit(2), F.size("words") - 1)))
            .withColumn("start", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)))
            .groupBy("lang", part_of(F.col("words"), F.col("start"), F.col("size")).alias("phrase"))
            .agg(F.max("a").alias("longer")))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, most: int = PHRASES) -> DataFrame:
    """The ``most`` strongest phrases of each language: ``lang``, ``rank``, ``phrase`` and its figures.

    A phrase has two to five words with no punctuation mark or line break between them, and occurs at
    least ``least`` times. It is scored at its weakest cut, by how much more often its two parts meet
    than chance would have it, in thousandths. Phrases that only occur within a longer one are left
    out. Null and empty texts have no words, a null ``lang`` is the language ``und``, and repeated
    rows count each time. Only ``text`` and ``lang`` are read.
    """
    chunks = settled(dictionary(docs))
    totals = chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("times")).alias("n"))
    words = frequent_words(chunks, least)
    phrases = words.unionByName(frequent_phrases(chunks, likely_pairs(chunks, words, least), least))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored(phrases, totals).join(inside_longer(phrases), ["lang", "phrase"], "left")
            .filter("longer is null or longer < a")
            .withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= most)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of all documents."""
    return collocations(read_documents(spark, tables_dir))
