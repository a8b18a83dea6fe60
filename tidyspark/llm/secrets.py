"""Finding and redacting secrets: assigned passwords and tokens, cloud access keys, long hex
strings, and other strings that a battery of randomness tests takes for keys.

Only DataFrame functions are used. Positions of matches follow from the lengths of the
matches and of the text between them.

The battery infers the encoding of a candidate string and tests its characters as draws from
that alphabet: chi-squared for uniformity, the runs test above and below the middle, and the
correlation of neighbours. Truly random strings have evenly spread p-values, others small ones.
So the p-values above 1/2 tell how many random strings there are among candidates of an encoding
and length, and with it the lowest cutoff that keeps the share of false findings under
``max_false_share``. Where there are too few strings to tell, a fixed cutoff for their length
decides, so a single key is found in a corpus of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyspark.llm.corpus import named_spans, read_documents, settled, unused_name

# Kinds in the order of spans that start together. (?i:) only touches ASCII letters.
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KINDS = ["assign", "access", "hex", "random"]
SHORTEST_VALUE = 6
# Unbroken strings with a digit and a letter.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[0-9+/_-]*[A-Za-z])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}"
ENCODINGS = {
    "hex": "0123456789abcdef",
    "upper-hex": "0123456789ABCDEF",
    "base32": "234567ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base62": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": "+/0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64url": "-0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz",
}
P_BINS = 20
# Cutoffs for classes with fewer distinct strings than FEWEST_STRINGS. From 32 characters on (class
# LONG_CLASS) about 6% of random strings have p-values below 0.05, and few ordinary ones are above.
# Shorter ordinary strings often pass at 0.05, so those need 0.2.
FEWEST_STRINGS = 200
LONG_CLASS, LEVEL, SHORT_LEVEL = 10, 0.05, 0.2
MAX_FALSE_SHARE = 0.05
REPLACEMENT = "[SECRET]"


def matches(text: Column, pattern: str, kind: str, group: int = 0, shortest: int = 0) -> Column:
    """Matches of ``pattern`` from left to right as an array of ``start``, ``place`` (of the
    kind), ``end`` and ``found``. Those whose ``group`` is below ``shortest`` are left out."""
    found = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"))
    none = F.array().cast("array<struct<start:int,place:int,end:int,found:string>>")

    def step(state: Column, m: Column) -> Column:
        start = state["at"] + m["gap"]
        end = start + F.coalesce(F.length(m["found"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("place"), end.alias("end"),
                        m["found"].alias("found"))
        return F.struct(end.alias("at"), F.when(F.length(m["part"]) >= shortest, F.concat(
            state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    first = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(found, first, step, lambda s: s["spans"])).otherwise(none)


def normal_tail(z: Column) -> Column:
    """Probability that a standard normal value is above ``z``, to three decimals."""
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def encoding_of(found: Column) -> Column:
    """The smallest encoding whose alphabet has all characters of ``found``."""
    kind = F.lit(None).cast("string")
    for name, alphabet in reversed(ENCODINGS.items()):
        kind = F.when(F.length(F.translate(found, alphabet, "")) == 0, name).otherwise(kind)
    return kind


def randomness(found: Column, encoding: Column) -> Column:
    """The battery's p-value of a string under its encoding, null without an encoding. The
    smallest of the three p-values is corrected for having been chosen among three."""
    alphabet = F.element_at(F.create_map(*[F.lit(x) for item in ENCODINGS.items() for x in item]), encoding)

    def test(s: Column) -> Column:
        code, n, size = s["code"], F.size(s["code"]).cast("double"), F.length(s["alphabet"]).cast("double")
        pairs = F.arrays_zip(F.slice(code, F.lit(1), F.size(code) - 1).alias("a"),
                             F.slice(code, F.lit(2), F.size(code) - 1).alias("b"))
        total = lambda values, of: F.aggregate(values, F.lit(0.0), lambda sum_, x: sum_ + of(x))
        squares = total(F.array_distinct(code), lambda c: F.pow(
            F.size(F.filter(code, lambda x: x == c)), F.lit(2.0)))
        uniform = (squares * size / n - n - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)
        # Of n - 1 neighbours, half lie on different sides of the middle of the alphabet.
        changes = total(pairs, lambda p: ((p["a"] < size / 2) != (p["b"] < size / 2)).cast("double"))
        runs = (changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        middle, spread = (size - 1) / 2, (size * size - 1) / 12
        serial = total(pairs, lambda p: (p["a"] - middle) * (p["b"] - middle)) / (spread * F.sqrt(n - 1))
        least = F.least(normal_tail(uniform), 2 * normal_tail(F.abs(runs)), 2 * normal_tail(F.abs(serial)))
        return 1 - F.pow(1 - least, F.lit(3.0))

    code = F.transform(F.filter(F.split(found, ""), lambda c: c != ""),
                       lambda c: (F.instr(alphabet, c) - 1).cast("double"))
    # A one-element array makes the codes a variable, computed once for all tests.
    return F.transform(F.array(F.struct(code.alias("code"), alphabet.alias("alphabet"))), test)[0]


def scan(text: Column) -> tuple[Column, Column]:
    """Spans of the fixed patterns, and the candidates with their encoding, length class and
    p-value. Strings that a fixed pattern has found are no candidates."""
    text = F.coalesce(text, F.lit(""))
    base = F.array_sort(F.concat(matches(text, ASSIGN, "assign", 2, SHORTEST_VALUE),
                                 matches(text, ACCESS, "access"), matches(text, HEX, "hex")))
    return base, matches(text, CANDIDATE, "random")


def with_findings(docs: DataFrame, text: str, base: str, candidates: str) -> DataFrame:
    """``docs`` with the columns ``base`` and ``candidates`` of ``scan``."""
    fixed, strings = scan(F.col(text))
    overlaps = lambda c: F.exists(base, lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))

    def tested(c: Column) -> Column:
        encoding = encoding_of(c["found"])
        return F.struct(c["start"], c["place"], c["end"], F.concat_ws(
            " ", encoding, F.floor(F.log2(c["end"] - c["start"]) * 2).cast("string")).alias("class"),
            randomness(c["found"], encoding).alias("p"), F.xxhash64(c["found"]).alias("key"))

    return (docs.withColumn(base, fixed).withColumn(candidates, strings)
            .withColumn(candidates, F.transform(F.filter(candidates, lambda c: ~overlaps(c)), tested)))


def cutoff(counts: list[int], length_class: int, max_false_share: float) -> float:
    """Lowest p-value that counts as random in a class with ``counts`` strings in each p-value bin.

    With r random strings, about r * (1 - c) of them have p-values of c or more; what a class has
    beyond that is taken for false findings. Few strings tell nothing about their class: then the
    tests' own level decides, and it also finds single keys among many ordinary strings, unless
    there are clearly more findings than chance explains.
    """
    level = SHORT_LEVEL if length_class < LONG_CLASS else LEVEL
    if sum(counts) < FEWEST_STRINGS:
        return level
    random = 2 * sum(counts[P_BINS // 2:])
    kept = [sum(counts[b:]) for b in range(P_BINS)]
    false = [n - random * (1 - b / P_BINS) for b, n in enumerate(kept)]
    sure = [b / P_BINS for b, n in enumerate(kept) if n and false[b] <= max_false_share * n]
    possible = [b / P_BINS for b, n in enumerate(kept) if false[b] <= max_false_share * n + 2 * n ** 0.5]
    return min([*sure[:1], max(level, *possible[:1])]) if possible else min([*sure[:1], 2.0])


def cutoffs(candidates: DataFrame, max_false_share: float = MAX_FALSE_SHARE) -> dict[str, float]:
    """The ``cutoff`` of each encoding and length class.

    ``candidates`` has an array of them in each row. Each distinct string counts once, so copies
    of one don't decide about the others. Only counts by class and p-value bin are gathered, a
    table of bounded size.
    """
    bins = (candidates.select(F.explode(candidates.columns[0]).alias("c")).filter("c.p is not null")
            .groupBy("c.class", F.least(F.floor(F.col("c.p") * P_BINS), F.lit(P_BINS - 1)).alias("bin"))
            .agg(F.count_distinct("c.key").alias("n")))
    counts: dict[str, list[int]] = {}
    for row in bins.collect():
        counts.setdefault(row["class"], [0] * P_BINS)[row["bin"]] = row["n"]
    return {name: cutoff(own, int(name.split()[-1]), max_false_share) for name, own in counts.items()}


def all_spans(base: str, candidates: str, lowest: dict[str, float]) -> Column:
    """The fixed patterns' spans and the candidates that pass, in order."""
    least = F.create_map(*[F.lit(x) for item in {"": 2.0, **lowest}.items() for x in item])
    spans = F.filter(candidates, lambda c: c["p"] >= F.element_at(least, c["class"]))
    bare = lambda c: F.struct(c["start"], c["place"], c["end"])
    return F.array_sort(F.concat(F.transform(base, bare), F.transform(spans, bare)))


def find_secrets(docs: DataFrame, max_false_share: float = MAX_FALSE_SHARE) -> DataFrame:
    """``doc_id`` and ``spans`` of every row of ``docs``: an array of ``start``, ``place`` (in
    ``KINDS``) and ``end`` in code points, sorted, end exclusive.

    Null and empty texts have no spans. Rows are searched one by one, so repeated rows and null
    ids stay; only ``doc_id`` and ``text`` are read.
    """
    found = settled(with_findings(docs.select(F.col("doc_id").cast("long"), "text"), "text", "base", "candidates")
                    .drop("text"))
    return found.select("doc_id", all_spans("base", "candidates", cutoffs(
        found.select("candidates"), max_false_share)).alias("spans"))


def redact_secrets(docs: DataFrame, max_false_share: float = MAX_FALSE_SHARE) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``REPLACEMENT``; overlapping spans
    become one. All other columns stay, but for ``n_chars``, which follows the new text."""
    base, candidates = unused_name(docs, "base"), unused_name(docs, "candidates")
    found = with_findings(docs, "text", base, candidates)
    lowest = cutoffs(found.select(candidates), max_false_share)
    text = F.col("text")

    def step(state: Column, s: Column) -> Column:
        piece = F.concat(state["out"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit(REPLACEMENT))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= state["at"], piece).otherwise(state["out"]).alias("out"))

    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    spans = all_spans(base, candidates, lowest)
    redacted = F.aggregate(spans, first, step, lambda s: F.concat(
        s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    clean = found.withColumn("text", F.when(F.size(base) + F.size(candidates) > 0, redacted).otherwise(text))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of all documents: how many of each fixed kind, a digest of those spans, and all
    spans as ``kind:start:end``."""
    return named_spans(find_secrets(read_documents(spark, tables_dir)), KINDS)
