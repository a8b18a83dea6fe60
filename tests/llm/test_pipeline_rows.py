"""Stages that filter or mix documents treat every row by itself, whatever its id. All texts are made
up."""

import random
from collections import Counter

import numpy as np
import tiktoken

import corpus_pipeline
from tidyspark.llm import byte_bpe, language_id, mixing, near_duplicates
from tidyspark.llm.corpus import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(seed: int, words: int = 40) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(words))


def test_rows_without_language_go_alone(spark):
    rows = [(1, sentence(1), "en", "s", 0), (1, None, "en", "s", 0), (None, "12 34", "en", "s", 0), (None, sentence(2), None, "s", 0)]
    kept = language_id.in_known_language(spark.createDataFrame(rows, SCHEMA))
    assert Counter(map(tuple, kept.collect())) == Counter([rows[0], rows[3]])


def test_one_copy_stays_whatever_the_ids(spark):
    copy, near = sentence(3), sentence(3) + " end"
    rows = [(1, copy, "en", "s", 0), (None, copy, "en", "s", 1), (None, near, "en", "s", 2), (2, copy, "de", "s", 3),
            (2, sentence(4), "en", "s", 4), (None, sentence(5), "en", "s", 5), (1, None, "en", "s", 6), (None, "", "en", "s", 7)]
    kept = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    numbers = [r.n_chars for r in kept.collect()]
    assert len(set(numbers) & {0, 1, 2, 3}) == 1
    assert sorted(set(numbers) - {0, 1, 2, 3}) == [4, 5, 6, 7] and len(numbers) == 5


def test_texts_are_not_shuffled_to_drop_copies(spark):
    rows = [(i, sentence(i % 5), "en", "s", i) for i in range(10)]
    kept = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert "Exchange hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
    assert len({r.text for r in kept.collect()}) == kept.count() == 5


def test_mix_with_sources_that_have_no_words(spark):
    rows = [(i, sentence(i), "en", "full", 0) for i in range(30)]
    rows += [(100, None, "en", "empty", 0), (101, "", "en", "empty", 0), (102, " \n", "en", None, 0)]
    taken = {r.doc_id: r for r in mixing.mix(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(taken) == len(rows)
    assert all(taken[i].taken == 0 == taken[i].target for i in (100, 101, 102))
    assert sum(r.taken for r in taken.values()) > 0
    only_empty = mixing.mix(spark.createDataFrame(rows[30:], SCHEMA)).collect()
    assert [r.taken for r in only_empty] == [0, 0, 0]


def test_two_hundred_languages(spark):
    alphabets = [chr(0x4E00 + 50 * i) + chr(0x4E01 + 50 * i) for i in range(200)]
    rows = [(i, " ".join([a, a[::-1], a * 2] * 5), f"lang{i:03}", "s", 0) for i, a in enumerate(alphabets)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: r.lang_pred for r in language_id.identify(docs, language_id.learn(docs)).collect()}
    assert np.mean([found[i] == f"lang{i:03}" for i in range(200)]) > 0.95


def test_pipeline_from_start_to_end(spark, tmp_path):
    rows = [(i % 40, sentence(i), "en", f"s{i % 3}", 0) for i in range(60)]
    rows += [(7, rows[0][1], "en", "s0", 0), (8, None, "en", "s1", 0), (9, "token = 'abcdef123' " + sentence(99), "en", "s1", 0)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        codec = byte_bpe.ByteBpe(f.read())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    texts = Counter(library.decode(np.frombuffer(r.token_ids, "<u4").tolist()) for r in corpus_pipeline.run(spark, str(tmp_path)).collect())
    originals = {text for _, text, *_ in rows[:60]}
    redacted = [text for text in texts if text not in originals]
    assert [t for t in redacted if "abcdef123" in t or sentence(99) not in t] == [] and len(redacted) <= 1
    assert len(originals & set(texts)) > 30 and max(texts.values()) <= 3
