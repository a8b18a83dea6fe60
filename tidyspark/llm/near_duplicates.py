"""Near-duplicate documents by b-bit MinHash.

A document is its set of word shingles. Documents with equal sets are one from the start. The
others are sketched by minima of hash functions. Documents that agree in all minima of a band
share a bucket and are candidates, if the low bits kept of their minima, compared by counting
bits, let the similarity be high enough. Candidates are confirmed on their full sets.

No bucket forms all its pairs. First every member is compared with one center of the bucket
only, which joins nearly all that belong together. Then only members that are still
in different components are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyspark.llm.corpus import read_documents, settled, unused_name
from tidyspark.operators.linkage import linked_roots
from tidyspark.session import scratch_folder

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
# A pair at the least similarity shares no bucket with a probability of one in a million.
BANDS, BAND_ROWS = 35, 5
KEPT_BITS = 4
COMPARED = 128  # minima whose low bits are kept, 16 to a 64-bit number
SHINGLES_AT_ONCE = 2048
BLOCK_SHINGLES = 2_000_000
DROPPED_AT_ONCE = 4_000_000  # row numbers in one broadcast, about 30 bytes each

_random = np.random.default_rng(20)
FACTORS = _random.integers(1 << 32, size=(BANDS * BAND_ROWS, 1), dtype=np.uint32) | np.uint32(1)
SHIFTS = _random.integers(1 << 32, size=(BANDS * BAND_ROWS, 1), dtype=np.uint32)
MIXERS = _random.integers(1 << 63, size=64, dtype=np.uint64) | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(32))) * MIXERS[-1]
    x = (x ^ (x >> np.uint64(29))) * MIXERS[-2]
    return x ^ (x >> np.uint64(32))


def shingles(text: str, words: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted hashes of the distinct shingles of a text, with A-Z in lower case. A text
    with fewer words has one shingle, and one without words none."""
    found = text.encode("utf-8", "surrogatepass").lower().split()  # bytes know only ASCII letters and spaces
    if not found:
        return np.zeros(0, np.uint64)
    code = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(code))
    total = np.full(len(code) - size + 1, size, np.uint64)
    for i in range(size):
        total += code[i:len(code) - size + 1 + i] * MIXERS[i]
    return np.unique(mixed(total))


def sketch(shingle_set: np.ndarray) -> tuple[list[int], list[int]]:
    """Bucket keys of all bands, and the packed low bits of the minima."""
    minima = np.full(len(FACTORS), 0xFFFFFFFF, np.uint32)
    short = (shingle_set >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), SHINGLES_AT_ONCE):
        values = short[i:i + SHINGLES_AT_ONCE] * FACTORS
        values += SHIFTS
        np.minimum(minima, values.min(axis=1), out=minima)
    rows = minima.astype(np.uint64).reshape(BANDS, BAND_ROWS)
    keys = mixed((rows * MIXERS[:BAND_ROWS]).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
    low = (minima[:COMPARED] & np.uint32(15)).astype(np.uint64).reshape(-1, 16)
    bits = (low << np.arange(0, 64, KEPT_BITS, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return keys.view(np.int64).tolist(), bits.view(np.int64).tolist()


def sketches(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``same`` (a digest of the whole set), ``keys`` and ``bits``."""
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, same, keys, bits = [], [], [], []
            for text in batch.column(1).to_pylist():
                own = shingles(text or "", words)
                size.append(len(own))
                same.append(xxhash.xxh3_128_digest(own.tobytes()) if len(own) else None)
                for to, values in zip((keys, bits), sketch(own) if len(own) else (None, None)):
                    to.append(values)
            yield pa.record_batch([
                batch.column(0), pa.array(size, pa.int64()), pa.array(same, pa.binary()),
                pa.array(keys, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "same", "keys", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch_batches, "doc_id long, n_shingles long, same binary, keys array<long>, bits array<long>")


def shingle_sets(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and its full set of ``shingles``."""
    def batches_of_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text or "", words).view(np.int64) for text in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        batches_of_sets, "doc_id long, shingles array<long>")


def may_be_similar(a: Column, b: Column) -> Column:
    """Whether the low bits of two sketches allow the least similarity.

    Different minima agree in their low bits by chance once in 2 ** KEPT_BITS times. With that
    corrected, a pair at the least similarity stays below the limit once in a billion times.
    """
    least, chance = SIMILAR_PERCENT / 100, 1 / (1 << KEPT_BITS)
    expected = least + (1 - least) * chance
    limit = COMPARED * expected - 6 * (COMPARED * expected * (1 - expected)) ** 0.5
    different = F.lit(0)
    for i in range(COMPARED * KEPT_BITS // 64):
        x = a[i].bitwiseXOR(b[i])
        any_bit = x
        for shift in range(1, KEPT_BITS):
            any_bit = any_bit.bitwiseOR(F.shiftrightunsigned(x, shift))
        different += F.bit_count(any_bit.bitwiseAND(F.lit(0x1111111111111111)))
    return COMPARED - different >= limit


def confirmed(pairs: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar enough. Only the texts of documents
    in pairs are cut into shingles."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = shingle_sets(docs.select(F.col("doc_id").cast("long"), "text").join(ids, "doc_id", "left_semi"), words)
    sets = settled(sets.dropDuplicates(["doc_id"]))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b")
            .filter(100 * shared >= SIMILAR_PERCENT * (F.size("set_a") + F.size("set_b") - shared))
            .select("a", "b"))


def links_between_components(members: DataFrame, roots: DataFrame, docs: DataFrame,
                             words: int) -> DataFrame:
    """Links ``a``, ``b`` between members of a bucket that are still in different components.

    Buckets whose members are all in one component have nothing left to compare. The others
    are dealt into blocks of bounded size, and each pair of blocks is compared in one task on
    the full sets. Only links that join components are returned, not all similar pairs.
    """
    placed = (members.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .select("key", "doc_id", F.coalesce("root", "doc_id").alias("root")))
    split = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
    apart = settled(placed.join(split.select("key"), "key"))
    sets = shingle_sets(docs.select(F.col("doc_id").cast("long"), "text").join(
        apart.select("doc_id").distinct(), "doc_id", "left_semi"), words).dropDuplicates(["doc_id"])
    apart = apart.join(sets, "doc_id")
    blocks = apart.groupBy("key").agg(F.ceil(F.sum(F.size("shingles")) / BLOCK_SHINGLES).alias("blocks"))
    own, other = F.pmod(F.xxhash64("doc_id"), "blocks"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    return (apart.join(blocks, "key").withColumn("own", own).withColumn("other", other)
            .withColumn("first", F.least("own", "other")).withColumn("second", F.greatest("own", "other"))
            .select("key", "first", "second", "doc_id", "root", "shingles")
            .groupBy("key", "first", "second").applyInArrow(joining_links, "a long, b long").distinct())


def joining_links(members: pa.Table) -> pa.Table:
    """For each member, one similar member of every other component in the table, if any. The
    largest component's members are only compared with, not compared themselves."""
    ids, roots = members["doc_id"].to_numpy(), members["root"].to_numpy()
    values, counts = np.unique(roots, return_counts=True)
    sets = members["shingles"].combine_chunks()
    sizes = np.diff(sets.offsets.to_numpy())
    _, code = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    marked = np.zeros(len(code) and code.max() + 1, bool)
    found = []
    for i in np.flatnonzero(roots != values[counts.argmax()]):
        own = code[starts[i]:starts[i] + sizes[i]]
        marked[own] = True
        shared = np.add.reduceat(marked[code], starts, dtype=np.int64)
        marked[own] = False
        similar = np.flatnonzero((100 * shared >= SIMILAR_PERCENT * (sizes + sizes[i] - shared)) & (roots != roots[i]))
        for j in similar[np.unique(roots[similar], return_index=True)[1]]:
            found.append((min(ids[i], ids[j]), max(ids[i], ids[j])))
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row of ``docs``.

    ``component_id`` is the smallest id reachable over links between similar documents, and
    ``kept`` marks the document that has it. Documents without text or words are linked with
    nothing and kept, as are rows without an id. Rows that repeat an id share its component.
    """
    sketched = settled(sketches(docs, words))
    # One document for each distinct set; copies, however many, go no further.
    unique = settled(sketched.filter("same is not null and doc_id is not null").groupBy("same")
                     .agg(F.min(F.struct("doc_id", "keys", "bits")).alias("first")).select("same", "first.*"))
    bits = unique.select("doc_id", "bits")
    members = unique.select("doc_id", F.explode("keys").alias("key"))
    # Each bucket has a center of its own choice, so a document meets many others.
    shared = (members.groupBy("key").agg(
        F.min(F.struct(F.xxhash64("key", "doc_id"), "doc_id"))["doc_id"].alias("center"),
        F.count("doc_id").alias("n")).filter("n > 1"))
    members = settled(members.join(shared, "key").filter("doc_id != center"))

    def similar(pairs: DataFrame) -> DataFrame:
        both = (pairs.distinct().join(bits.select(F.col("doc_id").alias("a"), F.col("bits").alias("bits_a")), "a")
                .join(bits.select(F.col("doc_id").alias("b"), F.col("bits").alias("bits_b")), "b"))
        return both.filter(may_be_similar(F.col("bits_a"), F.col("bits_b"))).select("a", "b")

    with_center = settled(similar(members.select(
        F.least("center", "doc_id").alias("a"), F.greatest("center", "doc_id").alias("b"))))
    links = settled(confirmed(with_center, docs, words))
    roots = linked_roots(links)

    more = settled(links_between_components(members.filter("n > 2"), roots, docs, words))
    roots = linked_roots(links.unionByName(more))

    component = unique.select("same", "doc_id").join(roots, F.col("doc_id") == F.col("node"), "left").select(
        F.col("same").alias("of"), F.coalesce("root", "doc_id").alias("component_id"))
    return (sketched.select("doc_id", "n_shingles", "same").join(component, F.col("same") == F.col("of"), "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents, by shingles of four words."""
    return near_duplicates(read_documents(spark, tables_dir), words=4)


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row left of each component: the first, in the order in which they are stored.

    Rows are told apart by a number that is written with them, so copies go whether they have the
    same, another or no ``doc_id``, and other rows with the id of a copy stay. Rows without text
    or words stay too."""
    spark, key = docs.sparkSession, unused_name(docs, "row_number")
    path = scratch_folder(spark, "numbered-rows")
    docs.withColumn(key, F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    numbered = rows.select(F.col(key).alias("doc_id"), "text")
    dropped = settled(near_duplicates(numbered).filter("not kept").select(F.col("doc_id").alias(key)))
    if dropped.count() <= DROPPED_AT_ONCE:  # the texts then stay where they are
        dropped = F.broadcast(dropped)
    return rows.join(dropped, key, "left_anti").select(*docs.columns)
