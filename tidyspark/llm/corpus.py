"""Reading the corpus tables and small helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyspark.session import checkpoint_root

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 4_000_000


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def unused_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def in_slices(batches: Iterator[pa.RecordBatch], text: int = 1) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the texts of column ``text`` come to about ``SLICE_BYTES`` at a
    time: words as Python objects take many times the memory of their text."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        cuts = [0, *(np.flatnonzero(np.diff(size // SLICE_BYTES)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def contents(values: pa.Array) -> tuple[np.ndarray, pa.Buffer]:
    """Offsets and bytes of binary ``values`` without nulls."""
    _, offsets, data = values.buffers() if len(values) else (None, None, None)
    offsets = np.frombuffer(offsets, np.int32)[values.offset:][:len(values) + 1] if offsets else np.zeros(1, np.int32)
    first, last = int(offsets[0]), int(offsets[-1])
    return offsets - first, data.slice(first, last - first) if last > first else pa.py_buffer(b"")


def cut_at(offsets: np.ndarray, data) -> pa.Array:
    """Binary values: the bytes of ``data`` from each of ``offsets`` up to the next one."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def joined(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    """The binary ``values`` from each of ``bounds`` up to the next one as one value."""
    offsets, data = contents(values)
    return cut_at(offsets[bounds], data)


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder, so that later
    steps neither repeat its work nor depend on the executors that did it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def named_spans(found: DataFrame, kinds: list[str]) -> DataFrame:
    """Counts and texts of the ``spans`` (``start``, ``place`` in ``kinds``, ``end``) of documents.

    The last of ``kinds`` is the one of spans that a method adds to the fixed patterns; the
    digest ``base_sha256`` leaves it out.
    """
    name = lambda s: F.concat_ws(":", F.element_at(F.array(*map(F.lit, kinds)), s["place"] + 1), s["start"], s["end"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["place"] == kinds.index(kind))).cast("long")
    base = F.filter("spans", lambda s: s["place"] < len(kinds) - 1)
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in kinds[:-1]],
        F.sha2(F.array_join(F.transform(base, name), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("spans", name), ",").alias("spans"), count(kinds[-1]).alias(f"n_{kinds[-1]}"))
