"""Phrases, page texts and whitened embeddings on small made-up rows, against plain versions."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tidyspark.llm import collocations, main_text, whitening

DOCS = "doc_id long, text string, lang string, chunk string, times long, a long"


def plain_collocations(rows, least, most):
    """Counts every phrase of every text by itself."""
    lower = {i: i + 32 for i in range(65, 91)}
    counts, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    counts[lang][tuple(words[i:i + size])] += 1
    result = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if a >= least and len(p) > 1}
        longer = Counter()
        for p, a in frequent.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    longer[p[i:i + size]] = max(longer[p[i:i + size]], a)
        found = []
        for p, a in frequent.items():
            if longer[p] < a:
                score, k = min((1000 * a * n[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(found)[:most], 1):
            result.append((lang, rank, p.decode(), -a, l, r, n[lang], -score))
    return sorted(result)


@pytest.mark.parametrize("words", [5, 40])
def test_collocations_equal_counting_every_phrase(spark, words):
    draw = random.Random(words)
    vocabulary = [f"W{i}é" for i in range(words)]
    passage = " ".join(draw.choices(vocabulary, k=90))  # longer than a chunk may be
    texts = [None, "", " \t\n", "a", "W1É w1é", "x" * 3000, passage, passage.upper(), f"{passage}\n{passage}", "la " * 500]
    texts += ["".join(word + draw.choice([" ", " ", "  ", "\t", ", ", ".\x0b"]) for word in draw.choices(vocabulary, k=60))
              for _ in range(40)]
    rows = [(i, text, draw.choice(["en", "de", None]), "c", 1, 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[6], (None, passage, "en", None, None, None)], DOCS).repartition(3)
    got = collocations.collocations(docs, least=4, most=30)
    assert sorted(map(tuple, got.collect())) == plain_collocations(
        [(r.text, r.lang) for r in docs.collect()], 4, 30)


def test_words_between_any_number_of_spaces():
    words = collocations.Words(b"  the  caf\xc3\xa9\n\n \n is open \nnow\n")
    assert words.texts(np.array([0, 1, 2]), np.array([1, 1, 4])).to_pylist() == ["the café", "café", "is open now"]
    assert (words.line_starts.tolist(), words.line_end.tolist()) == ([0, 2, 4], [2, 2, 4, 4, 5])
    assert len(collocations.chunks_of([b"", b" \t"])) == 0


def test_small_batches_are_counted_together():
    batches = [pa.record_batch({"lang": [lang], "chunk": ["a b"]}) for lang in ["en", "de"] * 50]
    assert [(lang, rows.num_rows) for lang, rows in collocations.by_language(iter(batches))] == [("en", 50), ("de", 50)]


def test_collocations_of_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], DOCS)).collect() == []


FURNITURE = """<html><head><title>Shop</title><style>p{}</style><script>if (a < b) x("<p>no</p>")</script></head><body>
<header><h1>Site name</h1></header><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies</div>"""
SENTENCE = "It was the best of times and it was the worst of times, as they all had said to him before."


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<p> </p>", ""), ("just text", "just text"),
    (f"{FURNITURE}<article><h1>Title</h1><p>One &amp;\n two&nbsp;<b>bo</b>ld<br>line<p>xyz</article><aside>more</aside>"
     "<footer>&copy; us</footer>", "Title\n\nOne & two bold line\n\nxyz"),
    # Without an article, short blocks go with their nearest neighbours.
    (f"{FURNITURE}<div><h2>Title</h2><p>{SENTENCE}</p><p>Short.</p></div><div><ul><li><a>Terms</a><li><a>Help</a></ul>"
     "<p>Top</p></div>", f"Title\n\n{SENTENCE}\n\nShort."),
    (f"<main><p>{SENTENCE}</p><div id='comments'><article class='comment'><p>{SENTENCE}</p></article></div>"
     "<form><label>Name</label><input></form></main>", SENTENCE),
    # Cut off within a tag, and with tags that close nothing.
    (f"</div><article></b><p>{SENTENCE}</span> End</p><p cla", f"{SENTENCE} End"),
    ("<article>" + "<p>word</p>" * 3000, "\n\n".join(["word"] * 3000)),
])
def test_main_text_leaves_out_page_furniture(html, text):
    assert main_text.main_text(html or "") == text


def test_extract_keeps_every_row(spark):
    schema = "page_id long, url string, html string, text string, n_chars string"
    rows = [(1, "u", "<p>é &#x1F600;</p>", "x", "y"), (1, "u", "<p>é &#x1F600;</p>", "x", "y"), (None, None, None, None, None)]
    got = main_text.extract(spark.createDataFrame(rows, schema))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(1, "u", "é \U0001f600", 3)] * 2 + [(None, None, "", 0)], key=str)
    assert main_text.extract(spark.createDataFrame([], schema)).collect() == []


VECTORS = "vec_id long, embedding array<float>, n int, component string"


@pytest.mark.parametrize("size", [1, 2, 3, 40])
def test_leading_components_are_eigenvectors(size):
    spread = np.random.default_rng(size).standard_normal((size, size))
    for matrix in (spread @ spread.T, np.eye(size), np.diag(np.arange(size) // 2 + 1.0)):
        values, vectors = whitening.leading_components(matrix, 8)
        expected = np.linalg.eigvalsh(matrix)[::-1][:8]
        assert np.allclose(values, expected[:len(values)], rtol=1e-10, atol=1e-12 * expected[0])
        assert np.allclose(vectors @ matrix, values[:, None] * vectors, atol=1e-10 * expected[0])
        assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)


def test_whitening_equals_a_plain_version(spark):
    vectors = np.random.default_rng(3).standard_normal((200, 10)).astype(np.float32) * np.arange(1, 11)
    rows = [(i, v.tolist(), 1, "c") for i, v in enumerate(vectors.astype(np.float32))]
    odd = [(900, None, 1, "c"), (901, [None] * 10, 1, "c"), (902, [float("nan")] * 10, 1, "c"), (903, [1.0], 1, "c"),
           (904, [float("inf")] * 10, 1, "c"), (905, [], 1, "c")]
    got = whitening.whiten(spark.createDataFrame(rows + odd, VECTORS).repartition(3)).toPandas()
    assert sorted(got.vec_id) == sorted(list(range(200)) * 8)
    x = np.floor(1024 * vectors.astype(np.float32).astype(float)) + 100_000
    covariance = np.cov(x.T, bias=True)
    share = np.linalg.eigvalsh(covariance)[::-1][:8] / np.trace(covariance)
    whitened = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(got.groupby("component").explained.first(), share)
    assert np.allclose(np.cov(whitened.T, bias=True), np.eye(8), atol=1e-9) and (got.identity_error < 1e-9).all()
    exact = ((len(x) * x - x.sum(0)) ** 2).sum(1).astype(int)
    assert got.groupby("vec_id").deviation.first().tolist() == exact.tolist()


def test_whitening_of_vectors_that_do_not_vary(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], 1, "c") for i in range(5)], VECTORS)
    assert whitening.whiten(same).collect() == [] == whitening.whiten(same.limit(0)).collect()
