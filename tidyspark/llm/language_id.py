"""Language identification of whole texts and of the spans of mixed ones.

The script of a word (by code point ranges) leaves only the languages seen in that script.
These are scored by the word's letter groups (naive Bayes, learned from labelled documents).
The Viterbi algorithm then finds the best sequence of languages, where changing the language
between two words costs ``SWITCH_COST``. All documents of a batch step through their words
together, as arrays.
"""

from __future__ import annotations

import bisect
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyspark.llm.corpus import in_slices, read_documents

UNDETERMINED = "und"
SWITCH_COST = 12.0
TRAINING_DOCUMENTS = 4000
GROUP_KINDS = 100_000
REMEMBERED_WORDS = 400_000
SCORED_AT_ONCE = 20_000
# First code point of the blocks of a script; a block ends where the next one begins.
SCRIPT_STARTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "thai"), (0x0E80, "other"), (0x1100, "hangul"),
    (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"),
    (0x3100, "han"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"),
]
STARTS = [start for start, _ in SCRIPT_STARTS]
SPANS = "array<struct<start:int,end:int,lang:string>>"
SPAN_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))


def letters(word: str) -> str:
    return "".join(filter(str.isalpha, word))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)


def script(word: str) -> str:
    """The script of the first letter."""
    return SCRIPT_STARTS[bisect.bisect_right(STARTS, ord(word[0])) - 1][1]


def letter_groups(word: str) -> list[str]:
    """Groups of one to three characters of the word with its ends marked."""
    marked = f"^{word}$"
    return [marked[i:i + n] for n in (1, 2, 3) for i in range(len(marked) - n + 1)]


def group_keys(code: np.ndarray, n: int) -> np.ndarray:
    """The groups of ``n`` characters that start at each code point but the last, as numbers."""
    key = code[:len(code) - n + 1]
    for i in range(1, n):
        key = key << 21 | code[i:len(code) - n + 1 + i]
    return key


class Model:
    """Scores of words in each language, from counts of letter groups and scripts."""

    def __init__(self, counts: list[tuple[str, str, int]]):
        self.langs = sorted({lang for lang, _, _ in counts})
        groups: dict[str, np.ndarray] = {}
        scripts: dict[str, np.ndarray] = {}
        for lang, group, n in counts:
            table = scripts if group.startswith("script ") else groups
            table.setdefault(group, np.zeros(len(self.langs)))[self.langs.index(lang)] += n
        # One row of log probabilities for each group by key, then one for unseen groups and
        # one of zeros for places where no group starts.
        total = sum(groups.values(), np.zeros(len(self.langs))) + 1
        keyed = sorted((int(group_keys(code_points(group), len(group))[0]), group) for group in groups)
        self.keys = np.array([key for key, _ in keyed] + [(1 << 63) - 1])
        self.table = np.array([np.log((groups[group] + 0.5) / total) for _, group in keyed]
                              + [np.log(0.5 / total), np.zeros(len(self.langs))])
        # A language is a candidate in a script that at least one in a thousand of its words has.
        words = sum(scripts.values(), np.zeros(len(self.langs))) + 1e-9
        self.barred = {name.removeprefix("script "): np.where(n / words < 0.001, -1e4, 0.0)
                       for name, n in scripts.items()}
        self.rows: dict[str, int] = {}
        self.scores = np.zeros((1, len(self.langs)))

    def score(self, words: list[str]) -> np.ndarray:
        """Log likelihoods of words by language, relative to the best one."""
        code = code_points("".join(f"^{word}$" for word in words))
        sizes = np.array([len(word) + 2 for word in words])
        left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(code))  # characters up to the word's end
        total = np.zeros((len(code), len(self.langs)))
        for n in (1, 2, 3):
            key = group_keys(code, n)
            at = np.searchsorted(self.keys, key)
            at[self.keys[at] != key] = len(self.table) - 2
            at[left[:len(key)] < n] = len(self.table) - 1
            total[:len(key)] += self.table[at]
        score = np.add.reduceat(total, np.cumsum(sizes) - sizes)
        score += np.array([self.barred.get(script(word), np.zeros(len(self.langs))) for word in words])
        return score - score.max(1, keepdims=True)

    def remember(self, words: set[str]) -> None:
        """Give every word a row of ``scores``; row 0 is for words without letters."""
        new = words - self.rows.keys()
        if len(self.rows) + len(new) > REMEMBERED_WORDS:
            self.rows, self.scores, new = {}, self.scores[:1], words
        scored, bare = [], []
        for word in new:
            text = word if word.isalpha() else letters(word)
            if text:
                scored.append(word)
                bare.append(text)
            else:
                self.rows[word] = 0
        self.rows.update(zip(scored, range(len(self.scores), len(self.scores) + len(scored))))
        self.scores = np.vstack([self.scores, *(self.score(bare[i:i + SCORED_AT_ONCE])
                                                for i in range(0, len(bare), SCORED_AT_ONCE))])


def best_paths(scores: np.ndarray, sizes: np.ndarray, switch_cost: float) -> np.ndarray:
    """The best language of each row of ``scores``. The first ``sizes[0]`` rows are the words of
    the first document and so on; documents are at least one word long and the longest first."""
    starts = np.cumsum(sizes) - sizes
    came_from = np.zeros(scores.shape, np.int16)
    value = scores[starts].copy()
    # Documents that have a word at each step: as they are sorted, the first ones.
    active = len(sizes) - np.searchsorted(sizes[::-1], np.arange(1, sizes[0] + 1))
    own = np.arange(scores.shape[1], dtype=np.int16)
    for step in range(1, sizes[0]):
        n = active[step]
        now = value[:n]
        best = now.argmax(1)
        other = now[np.arange(n), best][:, None] - switch_cost
        at = starts[:n] + step
        came_from[at] = np.where(now >= other, own, best[:, None])
        value[:n] = np.maximum(now, other) + scores[at]
    path = np.zeros(len(scores), np.int16)
    state = value.argmax(1)
    for step in range(sizes[0] - 1, -1, -1):
        n = active[step]
        at = starts[:n] + step
        path[at] = state[:n]
        state[:n] = came_from[at, state[:n]]
    return path


def label(model: Model, texts: list[str]) -> list[tuple[str, float, list[dict]]]:
    """Language, score and spans of each text."""
    if not model.langs:
        return [(UNDETERMINED, 0.0, [])] * len(texts)
    words = [text.lower().split() for text in texts]
    model.remember(set().union(*words))
    rows = [np.fromiter(map(model.rows.__getitem__, w), np.int64, len(w)) for w in words]
    with_letters = [np.flatnonzero(r) for r in rows]
    order = sorted((i for i, at in enumerate(with_letters) if len(at)), key=lambda i: -len(with_letters[i]))
    labels: list[tuple[str, float, list[dict]]] = [(UNDETERMINED, 0.0, [])] * len(texts)
    if not order:
        return labels
    sizes = np.array([len(with_letters[i]) for i in order])
    scores = model.scores[np.concatenate([rows[i][with_letters[i]] for i in order])]
    paths = np.split(best_paths(scores, sizes, SWITCH_COST), np.cumsum(sizes)[:-1])
    totals = np.add.reduceat(scores, np.cumsum(sizes) - sizes)
    for i, path, total in zip(order, paths, totals):
        share = np.bincount(path, minlength=len(model.langs)) / len(path)
        best = int(np.lexsort((total, share))[-1])
        # How sure the words together are, times the share of words in that language.
        sure = 1 / np.exp(np.minimum(total - total[best], 50)).sum()
        score = share[best] * (sure if share[best] == 1 else 1.0)
        changes = np.flatnonzero(np.diff(path)) + 1
        labels[i] = (model.langs[best], float(score), spans(texts[i], with_letters[i], path, changes, model.langs))
    return labels


def spans(text: str, at: np.ndarray, path: np.ndarray, changes: np.ndarray, langs: list[str]) -> list[dict]:
    """Runs of one language in code points; together they cover the text."""
    starts = [0]
    if len(changes):
        positions = [m.start() for m in re.finditer(r"\S+", text)]
        starts += [positions[at[c]] for c in changes]
    return [{"start": a, "end": b, "lang": langs[path[c]]}
            for a, b, c in zip(starts, [*starts[1:], len(text)], [0, *changes])]


def learn(labelled: DataFrame, most_documents: int = TRAINING_DOCUMENTS) -> Model:
    """A model from the ``text`` and ``lang`` of ``labelled``.

    At most about ``most_documents`` of them are used, chosen by a hash of the text; their
    letter groups are counted on the executors. The most frequent ones of each language make the
    model, ``GROUP_KINDS`` in all, shared equally so that rare languages keep theirs. Rows without
    text or language teach nothing.
    """
    labelled = labelled.select("text", "lang").filter("text is not null and lang is not null")
    parts = 1_000_000
    share = min(1.0, most_documents / max(1, labelled.count()))
    sample = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) < round(share * parts))

    def count_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            words = Counter((lang, word) for text, lang in zip(*(c.to_pylist() for c in batch.columns))
                            for word in text.lower().split())
            for (lang, word), n in words.items():
                if word := letters(word):
                    counts[lang, "script " + script(word)] += n
                    for group in letter_groups(word):
                        counts[lang, group] += n
        keys = list(counts)
        yield pa.record_batch([pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.string()),
                               pa.array(list(counts.values()), pa.int64())], ["lang", "letters", "n"])

    langs = max(1, sample.select("lang").distinct().count())
    counted = sample.mapInArrow(count_groups, "lang string, letters string, n long").groupBy("lang", "letters").agg(
        F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "letters"))
    frequent = counted.withColumn("place", place).filter(F.col("place") <= max(1, GROUP_KINDS // langs)).drop("place")
    return Model([tuple(row) for row in frequent.collect()])


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``spans`` of every row of ``docs``.

    Texts that are null or have no letter are ``und`` with score 0 and without spans. Of
    languages with equally many words, the one with the higher total score counts. Rows are
    labelled one by one, so repeated rows and null ids stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            lang, score, parts = zip(*label(shared.value, [t or "" for t in batch.column(1).to_pylist()]))
            yield pa.record_batch([batch.column(0), pa.array(lang, pa.string()), pa.array(score, pa.float64()),
                                   pa.array(parts, SPAN_TYPE)], ["doc_id", "lang_pred", "score", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        label_batches, f"doc_id long, lang_pred string, score double, spans {SPANS}")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that learns from three quarters of them."""
    docs = read_documents(spark, tables_dir)
    found = identify(docs, learn(docs.filter(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans")


def in_known_language(docs: DataFrame) -> DataFrame:
    """``docs`` without the texts that have no language (null, or no letter in them), by a model
    learned from their own ``lang``. If no row has one, all texts with a letter stay. Each row is
    judged by its own text, so rows with the same or no ``doc_id`` don't take each other along."""
    model = learn(docs)
    if not model.langs:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    shared, text = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, text):
            found = label(shared.value, [t or "" for t in batch.column(text).to_pylist()])
            yield batch.filter(pa.array([lang != UNDETERMINED for lang, _, _ in found]))

    return docs.mapInArrow(keep, docs.schema)
