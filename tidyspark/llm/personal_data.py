"""Personal data in texts: fixed patterns, and further spans that boosted trees accept.

E-mail and IP addresses, payment cards and phone numbers in their plain forms are always
reported. Generators with high recall propose further spans, which may overlap: numbers in
groups, written-out addresses, account numbers. Gradient-boosted trees score every proposal by its
format and by the words before it, a calibrated threshold accepts, and of overlapping ones the most
likely stays.

The trees learn from proposals that evidence settles: check digits, national phone formats after
a word like "call", addresses that are valid once rewritten, and on the other side dates, failed
check digits and words like "invoice". Others are left out, so they never count as counterexamples.
Made-up lines give such examples of every kind, so the trees also know kinds that a corpus lacks.
"""

from __future__ import annotations

import random
import re
import string
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyspark.llm.corpus import in_slices, named_spans, read_documents

# Kinds in the order of spans that start together.
KINDS = ["email", "ip", "card", "phone", "likely"]
LOCAL_PART = frozenset("._%+-" + string.ascii_letters + string.digits)
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NUMBER = re.compile(r"(?<![0-9A-Za-z])[+(]{0,2}[0-9](?:[ ().\-/]{0,2}[0-9]){6,}(?![0-9A-Za-z])")
AT = r"(?: ?[\[({<] ?(?:at|@) ?[\])}>] ?| ?@ ?)"
DOT = r"(?: ?[\[({<] ?(?:dot|\.) ?[\])}>] ?| dot |\.)"
ADDRESS = re.compile(rf"(?<![\w.%+-])[\w.%+-]{{1,64}}(?:{AT}[\w-]{{1,63}}(?:{DOT}[\w-]{{1,63}}){{1,4}}"
                     r"| at [\w-]{1,63}(?: dot [\w-]{1,63}){1,4})", re.IGNORECASE)
REWRITTEN = re.compile(r"[\w.%+-]+@(?:[\w-]+\.)+[^\W\d_]{2,}")
ACCOUNT = re.compile(r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?:[ -]?[0-9A-Z]){11,30}")
ACCOUNT_SIZES = {country: int(size) for size, countries in (item.split(":") for item in (
    "15:NO 16:BE 18:DK,FI,FO,GL,NL 19:MK,SI 20:AT,BA,EE,KZ,LT,LU,XK 21:CH,HR,LI,LV 22:BG,BH,CR,DE,GB,GE,IE,ME,RS,VA "
    "23:AE,GI,IL,IQ,TL 24:AD,CZ,ES,MD,PK,RO,SA,SE,SK,TN,VG 25:LY,PT,ST 26:IS,TR 27:FR,GR,IT,MC,MR,SM "
    "28:AL,AZ,BY,CY,DO,GT,HU,LB,PL,SV 29:BR,EG,PS,QA,UA 30:JO,KW,MU 31:MT,SC 32:LC").split())
    for country in countries.split(",")}
NATIONAL = re.compile(r"00[1-9][0-9]{7,12}|0[1-9][0-9]{7,10}|1?[2-9][0-9]{9}|[6-9][0-9]{8}")
COUNTRY_CODE = re.compile(r"\+[0-9]{1,3}[ .-]?(?=[(0-9])")
PHONE_WORD = re.compile(r"phone|call|\btel|mobile|\bcell|\bfax|\btél|móvil|\bhandy|contact|whatsapp", re.IGNORECASE)
OTHER_WORD = re.compile(r"order|invoice|isbn|version|serial|item|\bsku|\bref|ticket|[#$€£]", re.IGNORECASE)
DATE = re.compile(r"\(?(?:[12][0-9]{3}([-/.])[01]?[0-9]\1[0-3]?[0-9]|[0-3]?[0-9]([-/.])[0-3]?[0-9]\2[12][0-9]{3})(?![0-9])")
CONTEXT_CHARS = 30
TRAINING_DOCUMENTS = 10_000
TRAINING_CANDIDATES = 20_000
TREES, DEPTH, RATE = 40, 4, 0.3
LEAST_PRECISION = 0.98
NUMBERS, ADDRESSES, ACCOUNTS = range(3)  # the generators
# Lines to learn from; each # becomes a digit. The words say what a number is.
EXAMPLE_LINES = 1500
PHONE_FORMATS = ["0## #### ####", "0# ## ## ## ##", "0### ######", "(###) ###-####", "###-###-####", "###.###.####",
                 "1-###-###-####", "00## ### ######"]
OTHER_FORMATS = ["########", "####-####-##", "###-#-##-######-#", "##############", "#### #### #### ####", "#.##.###.####",
                 "20##-0#-1#", "1#.0#.20##", "20##-0#-1# 1#"]
PHONE_LEADS = ["call", "phone", "tel.", "mobile", "contact me on", "fax"]
OTHER_LEADS = ["order", "invoice", "isbn", "serial", "ticket", "ref"]
SPANS = "array<struct<start:int,place:int,end:int>>"
SPAN_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("place", pa.int32()), ("end", pa.int32())]))


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def digits_of(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @ sign outwards, so that long texts without one cost nothing."""
    end = 0
    at = text.find("@")
    while at >= 0:
        if domain := DOMAIN.match(text, at):
            start = at
            while start > end and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < at:
                end = domain.end()
                yield start, end
        at = text.find("@", max(at + 1, end))


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, place in ``KINDS`` and end of what the fixed patterns find."""
    spans = [(start, 0, end) for start, end in emails(text)]
    spans += [(m.start(), 1, m.end()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := digits_of(m[0])) <= 19 and luhn(digits):
            spans.append((m.start(), 2, m.end()))
    spans += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(digits_of(m[0])) <= 15]
    return sorted(spans)


def account_end(text: str, start: int, end: int) -> int | None:
    """Where the account number (IBAN) that begins at ``start`` ends by its country's length, if
    its check digits are right."""
    places = [i for i in range(start, end) if text[i].isalnum()][:ACCOUNT_SIZES.get(text[start:start + 2], 0)]
    if len(places) < ACCOUNT_SIZES.get(text[start:start + 2], 99) or text[places[-1] + 1:places[-1] + 2].isalnum():
        return None
    found = "".join(text[i] for i in places)
    return places[-1] + 1 if int("".join(str(int(c, 36)) for c in found[4:] + found[:4])) % 97 == 1 else None


def proposals(text: str, fixed: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Start, end and generator of possible personal data outside the ``fixed`` spans, by start."""
    spans = [(*m.span(), NUMBERS) for m in NUMBER.finditer(text)]
    spans += [(*m.span(), ADDRESSES) for m in ADDRESS.finditer(text)]
    spans += [(m.start(), account_end(text, *m.span()) or m.end(), ACCOUNTS) for m in ACCOUNT.finditer(text)]
    # Fixed spans of different kinds may overlap, so each end is the last one so far.
    starts, ends = [a for a, _, _ in fixed], []
    for _, _, end in fixed:
        ends.append(max(end, ends[-1] if ends else 0))
    return sorted(s for s in spans if (i := bisect_right(ends, s[0])) == len(ends) or starts[i] >= s[1])


def is_valid(text: str, start: int, end: int, generator: int) -> bool:
    """Whether an account number has right check digits, an address is one once rewritten, or a
    number has the format of a national phone number."""
    if generator == ACCOUNTS:
        return account_end(text, start, end) == end
    if generator == NUMBERS:
        return bool(NATIONAL.fullmatch(digits_of(text[start:end])))
    plain = re.sub(f"{AT}| at ", "@", text[start:end], count=1, flags=re.IGNORECASE)
    return bool(REWRITTEN.fullmatch(re.sub(DOT, ".", plain, flags=re.IGNORECASE)))


def features(text: str, start: int, end: int, generator: int) -> list[float]:
    """Format of a span, without a country code (a leading + would only restate a fixed pattern),
    then how near the words before it are that speak for a phone number and for something else."""
    found = COUNTRY_CODE.sub("", text[start:end], count=1)
    digits, groups = digits_of(found), re.findall(r"[0-9]+", found) or [""]
    before = text[max(0, start - CONTEXT_CHARS):start]
    near = [max((m.end() - len(before) for m in word.finditer(before)), default=-CONTEXT_CHARS)
            for word in (PHONE_WORD, OTHER_WORD)]
    return [generator, is_valid(text, start, end, generator), DATE.match(text, start, end) is not None,
            len(digits) >= 14 and luhn(digits), len(found), len(digits), len(digits) / len(found), len(groups),
            max(map(len, groups)), len(groups[0]), len(groups[-1]), len(set(digits)), found.count("."),
            found.count(" ") + found.count("-"), "(" in found, *near, near[0] - near[1]]


def evidence(x: list[float]) -> bool | None:
    """What the ``features`` of a proposal settle about it; None if nothing."""
    generator, valid, date, card, _, digits, *_, nearer = x
    if generator != NUMBERS:
        return bool(valid)
    if date or digits > 19 or digits >= 14 and not card or nearer < 0:
        return False
    return True if valid and nearer > 0 else None


def examples(text: str) -> list[list[float]]:
    """Features and truth of what is settled in a text, once with the words before it and once as if
    there were none, so that the trees can judge by format alone."""
    fixed = fixed_spans(text)
    known = [(features(text, a, b, NUMBERS), True) for a, kind, b in fixed if KINDS[kind] in ("card", "phone")]
    known += [(x, truth) for span in proposals(text, fixed) if (truth := evidence(x := features(text, *span))) is not None]
    return [[float(value) for value in (*x[:-3], *near, truth)] for x, truth in known
            for near in (x[-3:], (-CONTEXT_CHARS, -CONTEXT_CHARS, 0))]


def example_lines() -> Iterator[str]:
    """Made-up lines with numbers, addresses and account numbers that belong to nobody."""
    draw = random.Random(1)
    fill = lambda form: re.sub("#", lambda _: draw.choice("23456789"), form)
    word = lambda: "".join(draw.choices(string.ascii_lowercase, k=draw.randint(3, 9)))
    for _ in range(EXAMPLE_LINES // 5):
        yield f"{draw.choice(PHONE_LEADS)} {fill(draw.choice(PHONE_FORMATS))}"
        yield f"{draw.choice(OTHER_LEADS)} {fill(draw.choice(OTHER_FORMATS + PHONE_FORMATS[:1]))}"
        yield f"{word()} {fill(draw.choice(OTHER_FORMATS))}"
        at, dot = draw.choice([(" (at) ", "."), (" [at] ", " [dot] "), (" at ", " dot "), (" @ ", ".")])
        yield f"{word()}{at}{word()}{dot}{draw.choice(['com', 'org', 'net', fill('##')])}"
        country = draw.choice(sorted(ACCOUNT_SIZES))
        number = fill("#" * (ACCOUNT_SIZES[country] - 4))
        check = 98 - int(number + "".join(str(int(c, 36)) for c in country) + "00") % 97
        yield f"{country}{(check + draw.choice([0, 0, 1])) % 100:02}{number}"


class BoostedTrees:
    """Gradient boosting of small regression trees for the logistic loss."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        self.trees: list = []
        self.prior = float(np.log((y.mean() + 1e-3) / (1 - y.mean() + 1e-3)))
        total = np.full(len(y), self.prior)
        for _ in range(TREES):
            chance = 1 / (1 + np.exp(-total))
            self.trees.append(self.grow(x, y - chance, chance * (1 - chance), DEPTH))
            total += self.value(self.trees[-1], x)

    def grow(self, x: np.ndarray, gradient: np.ndarray, weight: np.ndarray, depth: int):
        """A leaf's value, or a feature, a threshold and the trees below and above it."""
        gain = lambda g, h: g * g / (h + 1)
        best = (1e-6, None, None)
        for i in range(x.shape[1] if depth else 0):
            for limit in np.unique(np.quantile(np.unique(x[:, i]), np.linspace(0, 0.95, 12), method="lower")):
                low = x[:, i] <= limit
                if low.any() and not low.all():
                    g, h = gradient[low].sum(), weight[low].sum()
                    rise = (gain(g, h) + gain(gradient.sum() - g, weight.sum() - h)
                            - gain(gradient.sum(), weight.sum()))
                    best = max(best, (rise, i, limit), key=lambda b: b[0])
        if best[1] is None:
            return RATE * gradient.sum() / (weight.sum() + 1)
        low = x[:, best[1]] <= best[2]
        return (*best[1:], *(self.grow(x[part], gradient[part], weight[part], depth - 1) for part in (low, ~low)))

    def value(self, tree, x: np.ndarray) -> np.ndarray:
        if not isinstance(tree, tuple):
            return np.full(len(x), tree)
        feature, limit, below, above = tree
        return np.where(x[:, feature] <= limit, self.value(below, x), self.value(above, x))

    def chance(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.prior - sum(self.value(tree, x) for tree in self.trees)))


def learn(docs: DataFrame) -> tuple[BoostedTrees, float]:
    """Trees and threshold from ``example_lines`` and from at most about ``TRAINING_DOCUMENTS``
    documents, chosen by a hash of the text, with at most ``TRAINING_CANDIDATES`` examples."""
    texts = docs.select("text").filter("text is not null")
    parts = 1_000_000
    share = min(1.0, TRAINING_DOCUMENTS / max(1, texts.count()))

    def in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [x for text in batch.column(0).to_pylist() for x in examples(text)]
            yield pa.record_batch([pa.array(rows, pa.list_(pa.float64()))], ["x"])

    found = (texts.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) < round(share * parts))
             .mapInArrow(in_batches, "x array<double>").orderBy(F.xxhash64("x"), "x").limit(TRAINING_CANDIDATES).collect())
    data = np.array([x for line in example_lines() for x in examples(line)] + [row.x for row in found])
    x, y = data[:, :-1], data[:, -1]
    fitted = np.random.default_rng(0).random(len(y)) > 1 / 3
    trees = BoostedTrees(x[fitted], y[fitted])
    # The lowest threshold above which enough of the settled examples held back are personal data.
    chance, known = trees.chance(x[~fitted]), y[~fitted]
    levels = np.unique(chance)
    precision = np.array([known[chance >= level].mean() for level in levels])
    good = np.flatnonzero(precision >= LEAST_PRECISION)
    return trees, float(levels[good[0]]) if len(good) else 1.0


def most_likely(spans: list[tuple[int, int, float]]) -> list[tuple[int, int, float]]:
    """Of ``spans`` (start, end, chance; by start), the likeliest of those that overlap."""
    chosen: list[tuple[int, int, float]] = []
    for span in spans:
        if not chosen or span[0] >= chosen[-1][1]:
            chosen.append(span)
        elif span[2] > chosen[-1][2]:
            chosen[-1] = span
    return chosen


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every row of ``docs``: an array of ``start``, ``place`` (in
    ``KINDS``) and ``end`` in code points, sorted, end exclusive.

    Spans of the fixed patterns may overlap those of another kind; spans that the trees add
    overlap no other. Null and empty texts have no spans. Rows are searched one by one, so
    repeated rows and null ids stay.
    """
    model = docs.sparkSession.sparkContext.broadcast(learn(docs))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, threshold = model.value
        for batch in in_slices(batches):
            texts = [text or "" for text in batch.column(1).to_pylist()]
            spans = [fixed_spans(text) for text in texts]
            proposed = [(i, *span) for i, text in enumerate(texts) for span in proposals(text, spans[i])]
            accepted: dict[int, list[tuple[int, int, float]]] = {}
            if proposed:
                chance = trees.chance(np.array([features(texts[i], *span) for i, *span in proposed], float))
                for (i, a, b, _), c in zip(proposed, chance.tolist()):
                    if c >= threshold:
                        accepted.setdefault(i, []).append((a, b, c))
            for i, own in accepted.items():
                spans[i] += [(a, len(KINDS) - 1, b) for a, b, _ in most_likely(own)]
            rows = [[{"start": a, "place": k, "end": b} for a, k, b in sorted(own)] for own in spans]
            yield pa.record_batch([batch.column(0), pa.array(rows, SPAN_TYPE)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, f"doc_id long, spans {SPANS}")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of all documents: how many spans of each fixed kind, a digest of these, and
    all spans as ``kind:start:end``."""
    return named_spans(find_personal_data(read_documents(spark, tables_dir)), KINDS)
