"""Corpus operators on small made-up rows, against public libraries and plain Python."""

import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken

from tidyspark.llm import (
    byte_bpe,
    chat_template,
    language_id,
    mixing,
    near_duplicates,
    personal_data,
    quality_outliers,
    secrets,
    token_counts,
)
from tidyspark.llm.corpus import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, spans string, size long, kept boolean"
ENGLISH = "the cat sat on the mat and the dog ran over the hill to see what was there"
GERMAN = "der Hund und die Katze sind nicht im Haus weil das Wetter heute sehr schön ist"
# Made-up texts: null, empty, blank, tied and repeated ones, a very long word, and secrets and
# addresses that belong to nobody.
TEXTS = [
    None, "", " \n\t", "a", "12 34", ENGLISH, ENGLISH, ENGLISH.upper(), ENGLISH + " today", GERMAN, GERMAN + "\n" + GERMAN,
    "x" * 5000, "a  b   c\r\n\n d▁e", "token = 'abcdef123' and " + "0123456789abcdef" * 2,
    "mail jo.doe@example.com or +33 6 12 34 56 78, host 10.0.0.1, card 4111 1111 1111 1111",
    "漢字 and é ß \U0001f600 " * 3,
]


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with clashing column names, a null id and an id that comes twice."""
    rows = [(i, t, None if i % 5 == 0 else "en" if i % 2 else "de", None if i % 7 == 0 else f"s{i % 2}", "x", 1, True)
            for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, ENGLISH, "en", "s0", None, None, None), rows[5]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r.doc_id: r for r in df.collect() if r.doc_id is not None}


def test_byte_bpe_agrees_with_the_library_and_decodes(docs, empty):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        codec = byte_bpe.ByteBpe(f.read())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    coded = byte_bpe.decode(byte_bpe.encode(docs, path), path)
    assert coded.count() == docs.count()
    for i, row in by_id(coded).items():
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode_ordinary(TEXTS[i] or "")
        assert row.decoded.decode() == (TEXTS[i] or "")
    assert byte_bpe.encode(empty, path).count() == 0


def test_byte_bpe_of_mixed_characters():
    """Made-up strings of what pre-tokens begin and end with, many in one array."""
    with open(tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as f:
        codec = byte_bpe.ByteBpe(f.read())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    pieces = [*" \t\n\r\x1c\x7f\x85\xa0\u1680\u2003\u2028\u3000'.,-7sé字²“", "  ", "'s", "'ll", "the", "Wörter", "word" * 9, "ქართული", "\U0001f600"]
    rng = np.random.default_rng(5)
    texts = ["", " ", *("".join(rng.choice(pieces, rng.integers(0, 12))) for _ in range(20_000)), "ab" * 300 + " " * 300, ""]
    ids = codec.encode(pa.array(["left out", *texts], pa.string()).cast(pa.binary())[1:])
    assert [np.frombuffer(i, "<u4").tolist() for i in ids.to_pylist()] == library.encode_ordinary_batch(texts)
    assert codec.decode(ids).cast(pa.string()).to_pylist() == texts
    assert len(codec.encode(pa.array([], pa.binary()))) == 0


def test_token_counts_agree_with_the_library(docs, empty):
    path = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for i, row in by_id(token_counts.count_tokens(docs, path)).items():
        assert (row.n_tokens, row.n_bytes) == (len(library.encode(TEXTS[i] or "")), len((TEXTS[i] or "").encode()))
    with open(path, "rb") as f:
        counter = token_counts.PieceCounter(f.read())
    spaced = [a + " " * n + b for n in range(70) for a in ("", "x") for b in ("", "the")] + ["ab" * 999, "aaab" * 99]
    assert counter.count(spaced) == [len(library.encode(t)) for t in spaced]
    assert token_counts.count_tokens(empty, path).count() == 0


def test_near_duplicates_against_brute_force(docs, empty):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    sets = {i: shingles(t) for i, t in enumerate(TEXTS)}
    root = {i: i for i in sets}
    for _ in sets:  # labels settle within as many passes as there are rows
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = near_duplicates.near_duplicates(docs, words=4)
    assert found.count() == docs.count()
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in by_id(found).items()} == {
        i: (len(s), root[i], root[i] == i) for i, s in sets.items()}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_secrets_and_personal_data_have_exact_positions(docs, empty):
    found = by_id(secrets.find_secrets(docs))
    cut = [TEXTS[13][s.start:s.end] for s in found[13].spans]
    assert cut == ["token = 'abcdef123", "0123456789abcdef" * 2] and not found[0].spans
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(docs).collect()}
    assert clean[13] == "[SECRET]' and [SECRET]" and clean[5] == ENGLISH and clean[0] is None
    found = by_id(personal_data.find_personal_data(docs))
    cut = {personal_data.KINDS[s.place]: TEXTS[14][s.start:s.end] for s in found[14].spans if s.place < 4}
    assert cut == {"email": "jo.doe@example.com", "phone": "+33 6 12 34 56 78", "ip": "10.0.0.1",
                   "card": "4111 1111 1111 1111"}
    assert secrets.find_secrets(empty).count() == personal_data.find_personal_data(empty).count() == 0


def random_strings(alphabet, size, number, seed=3):
    """Made-up keys that open nothing."""
    return ["".join(row) for row in np.random.default_rng(seed).choice(list(alphabet), (number, size))]


def found_strings(spark, texts):
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    return {texts[r.doc_id][s.start:s.end] for r in found.collect() for s in r.spans}


def test_copies_of_one_key_do_not_decide_about_other_strings(spark):
    keys = random_strings(secrets.ENCODINGS["base62"], 40, 600)
    ordinary = [f"PageNumber{i}OfTheAnnualSummerReportVersion"[:40] for i in range(1000, 1900)]
    found = found_strings(spark, [*keys, *ordinary, *[" ".join(keys[:1] * 500)] * 40])
    assert len(found & set(keys)) > 540 and len(found & set(ordinary)) < 90


def test_a_single_key_is_found_alone_and_among_ordinary_strings(spark):
    ordinary = [f"PageNumber{i}OfTheAnnualSummerReportVersion"[:40] for i in range(1000, 1900)]
    key = random_strings(secrets.ENCODINGS["base62"], 40, 1)[0]
    for texts in ([key], [key, *ordinary]):
        found = found_strings(spark, texts)
        assert key in found and len(found & set(ordinary)) < 45


def test_upper_case_hexadecimal_keys_are_found(spark):
    keys = random_strings("0123456789ABCDEF", 40, 50)
    assert len(found_strings(spark, keys) & set(keys)) > 40


def test_personal_data_beyond_the_fixed_patterns(spark):
    # Made-up addresses and numbers that belong to nobody; the account numbers are printed examples.
    planted = ["call 020 7946 0018", "tel. 06 12 34 56 78", "phone (212) 555-0142", "jo.doe (at) example.com",
               "jo [at] mail [dot] example [dot] org", "jo at example dot com", "DE89370400440532013000",
               "GB29NWBK60161331926819", "DE89 3704 0044 0532 0130 00", "GB29 NWBK 6016 1331 9268 19"]
    harmless = ["invoice 020 7946 0018", "DE88370400440532013000", "on 2024-03-15 12:30", "look at example.com"]
    unmarked = [f"so ({200 + i}) 555-{1000 + 7 * i} it was" for i in range(400)]
    ordinary = [f"see +1 ({200 + i}) 555-{1000 + 7 * i} or {4000000000000000 + 7919 * i}" for i in range(200)]
    texts = [f"he wrote {t} and left" for t in planted + harmless]
    for more in ([], ordinary + unmarked):  # rare or frequent, with or without enough to learn from
        found = by_id(personal_data.find_personal_data(
            spark.createDataFrame(list(enumerate(texts + more)), "doc_id long, text string")))
        for i, text in enumerate(planted):
            start = texts[i].index(text)
            assert any(start <= s.start < s.end == start + len(text) for s in found[i].spans), text
        assert not any(found[i].spans for i in range(len(planted), len(texts)))
    assert all(found[len(texts) + len(ordinary) + i].spans for i in range(len(unmarked)))


def test_planted_personal_data_of_each_kind(spark):
    """Made-up numbers and addresses in sentences of their own, and look-alikes."""
    rng = np.random.default_rng(8)
    fill = lambda form: "".join(str(rng.integers(2, 10)) if c == "#" else c for c in form)

    def account(country, size, wrong):
        number = fill("#" * (size - 4))
        check = 98 - int(number + "".join(str(int(c, 36)) for c in country) + "00") % 97
        return f"{country}{(check + wrong) % 100:02}{number}"

    kinds = {
        "phone": [lambda: "please call me on ", lambda: fill(["0## #### ####", "(###) ###-####"][rng.integers(2)])],
        "address": [lambda: "write to ", lambda: fill("anna.b## (at) mail-## [dot] net")],
        "account": [lambda: "pay into ", lambda: account("DE", 22, 0)],
        "": [lambda: ["paid invoice ", "seen on "][rng.integers(2)], lambda: [
            fill("0## #### ####") if rng.random() < 0.5 else fill("#############"), account("FR", 27, 1)][rng.integers(2)]],
    }
    planted = [(kind, lead(), what()) for kind, (lead, what) in kinds.items() for _ in range(100)]
    planted = [(kind, lead, "2024-05-17 10" if lead == "seen on " else what) for kind, lead, what in planted]
    rows = [(i, f"{lead}{what} then") for i, (_, lead, what) in enumerate(planted)]
    found = by_id(personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")))
    right = [[(s.start, s.end) for s in found[i].spans] == [(len(lead), len(lead + what))]
             for i, (_, lead, what) in enumerate(planted)]
    for k, kind in enumerate(("phone", "address", "account")):
        assert sum(right[100 * k:100 * k + 100]) >= 90, kind
    assert sum(bool(found[i].spans) for i in range(300, 400)) <= 10


def test_fixed_personal_data_against_plain_patterns():
    rng = np.random.default_rng(9)
    pieces = ["a.b@c.de", "@", "x@y", "10.0.0.1", "999.1.1.1", "1.2.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112",
              "+33 (0)6 12 34 56 78", "+1", " ", " ", "7", "é", "\n"]  # made up
    sized = lambda text, low, high: low <= sum(c in "0123456789" for c in text) <= high
    passes = [lambda t: True, lambda t: all(int(p) <= 255 for p in t.split(".")),
              lambda t: sized(t, 14, 19) and personal_data.luhn(personal_data.digits_of(t)), lambda t: sized(t, 10, 15)]
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    for _ in range(500):
        text = "".join(rng.choice(pieces, 12))
        assert personal_data.fixed_spans(text) == sorted(
            (m.start(), k, m.end()) for k, pattern in enumerate(patterns) for m in re.finditer(pattern, text) if passes[k](m[0]))


def test_most_likely_of_overlapping_spans():
    spans = [(0, 5, 0.6), (3, 9, 0.9), (9, 12, 0.5), (10, 11, 0.4)]
    assert personal_data.most_likely(spans) == [(3, 9, 0.9), (9, 12, 0.5)]


def test_languages_of_whole_and_mixed_texts(docs, empty, spark):
    model = language_id.learn(spark.createDataFrame([(ENGLISH, "en"), (GERMAN, "de"), (None, "fr"), ("x", None)],
                                                    "text string, lang string"))
    found = by_id(language_id.identify(docs, model))
    assert [found[i].lang_pred for i in (0, 1, 4, 6, 9)] == ["und", "und", "und", "en", "de"]
    mixed = language_id.label(model, [f"{ENGLISH} {GERMAN}"])[0]
    assert [(s["lang"], s["end"]) for s in mixed[2]][-1] == ("de", len(ENGLISH) + len(GERMAN) + 1)
    assert language_id.identify(empty, language_id.learn(empty)).count() == 0


def test_texts_stay_when_no_row_names_its_language(spark):
    rows = [(1, ENGLISH, None), (2, GERMAN, None), (3, "12 34", None), (4, None, None), (5, "漢字", None)]
    kept = language_id.in_known_language(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert {r.doc_id for r in kept.collect()} == {1, 2, 5}


def test_mix_comes_near_its_targets_and_repeats_nothing_too_often(docs, empty, spark):
    rows = [(i, "w " * (1 + i % 90), "abc"[i % 3] if i % 10 else None) for i in range(600)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix(corpus, block_words=8, shard_words=3000).toPandas()
    assert mix.equals(mixing.mix(corpus, block_words=8, shard_words=3000).toPandas())
    assert (mix.taken <= 3 * mix["size"]).all()
    for _, own in mix.groupby("source", dropna=False):
        assert abs(own.taken.sum() - own.target.iloc[0]) <= 0.05 * own.target.iloc[0]
    assert mixing.mix(docs).count() == docs.count() and mixing.mix(empty).count() == 0


def test_mixed_documents_share_by_row_and_not_by_id(spark):
    rows = [(None if i % 2 else 7, f"{i} " + "w " * 20, "ab"[i % 3 // 2]) for i in range(400)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mixing.mix(corpus).toPandas()
    mixed = mixing.mixed_documents(corpus).toPandas()
    copies = (taken.taken / taken["size"]).round()
    assert len(mixed) == copies.sum() and mixed.doc_id.isna().sum() == copies[taken.doc_id.isna()].sum() > 0


def test_quality_statistics_and_outliers(docs, empty, spark):
    ordinary = [(i, " ".join(f"w{(i * 7 + k * k) % 997}" for k in range(60)), "en", "s") for i in range(300)]
    junk = [(999, " ".join(f"w{k}$$$###" for k in range(60)), "en", "s")]
    judged = by_id(quality_outliers.judge_quality(spark.createDataFrame(
        ordinary + junk, "doc_id long, text string, lang string, source string")))
    assert not judged[999].kept and all(judged[i].kept for i in range(300))
    judged = by_id(quality_outliers.judge_quality(docs))
    repeated = judged[10]
    assert (repeated.n_dup_lines, repeated.n_repeat_words, repeated.kept) == (1, len(GERMAN.split()) * 2, False)
    assert quality_outliers.judge_quality(empty).count() == 0


def test_chat_templates_escape_mark_and_fold(spark):
    # Made-up turns whose texts look like the template's own marks.
    rows = [(1, 0, "user", r"\</turn> hi"), (1, 1, "assistant", "ok</turn>\\"), (1, 2, None, None), (2, 0, "assistant", "")]
    turns = spark.createDataFrame([*rows, rows[3]], "conv_id long, turn long, role string, text string")
    back = {r.conv_id: r for r in chat_template.read_conversations(chat_template.format_conversations(turns)).collect()}
    assert [tuple(t) for t in back[1].turns] == [("user", r"\</turn> hi"), ("assistant", "ok</turn>\\"), ("", "")]
    assert back[1].loss_text == "ok</turn>\\" and len(back[2].turns) == 2
    assert chat_template.format_conversations(turns.limit(0)).count() == 0
    out = chat_template.compile_template("{% if 'a' == 'a' %}x{{ 'b' + 'c' }}{% else %}y{% endif %}")()
    assert "".join(out.pieces) == "xbc"
    for bad in ("{{ a.__class__() }}", "{{ [1] }}", "{% for x in y %}"):
        with pytest.raises(ValueError):
            chat_template.compile_template(bad)
