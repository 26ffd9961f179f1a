"""Near-duplicate documents by SimHash.

Fingerprints are compared through tables of their distances to fixed reference
fingerprints: by the triangle inequality, two fingerprints within ``distance``
bits differ by no more than that in any column.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import stream, table, written
from .graph import components

SHINGLE = 4
DISTANCE = 4
#: Fingerprints of one bucket that are compared in one piece.
PIECE = 1000

PIVOTS = np.random.default_rng(64).integers(0, 2**64, 24, dtype=np.uint64)


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """Majority of each bit over the hashes of all word shingles; 0 without words."""
    words = text.lower().split()                        # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    counts = np.zeros(64, np.int64)
    total = max(1, len(words) - shingle + 1)
    ends = ends[shingle - 1 :] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    for at in range(0, total, 1 << 14):
        hashes = np.array([digest(joined[a : b - 1], 42) for a, b in zip(starts[at : at + (1 << 14)], ends[at : at + (1 << 14)])], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * counts > total, bitorder="little").tobytes(), "little", signed=True)


def _fingerprints(shingle: int):
    def run(batches):
        for batch in stream(batches):
            found = [fingerprint(t or b"", shingle) for t in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.int64())], ["doc_id", "print"])

    return run


def _trees(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` items the smallest one linked to it, directly or not."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _compare(distance: int):
    """Links within each bucket of a sorted partition, as few as connect it."""

    def links(bucket, prints):
        columns = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
        left, right = [], []
        step, open_ = 1, np.arange(len(prints))
        while True:
            open_ = open_[open_ + step < len(prints)]
            open_ = open_[bucket[open_] == bucket[open_ + step]]
            if not len(open_):
                break
            near = open_
            for column in columns.T:
                near = near[np.abs(column[near] - column[near + step]) <= distance]
            near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= distance]
            left.append(near)
            right.append(near + step)
            step += 1
        if not left:
            return None
        root = _trees(len(prints), np.concatenate(left), np.concatenate(right))
        linked = root != np.arange(len(prints))
        return pa.RecordBatch.from_arrays(
            [pa.array(prints[linked].view(np.int64)), pa.array(prints[root[linked]].view(np.int64))], ["a", "b"])

    def run(batches):
        bucket, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            bucket = np.r_[bucket, batch["bucket"].to_numpy()]
            prints = np.r_[prints, batch["print"].to_numpy().view(np.uint64)]
            whole = np.searchsorted(bucket, bucket[-1]) if len(bucket) else 0
            if whole:
                if found := links(bucket[:whole], prints[:whole]):
                    yield found
                bucket, prints = bucket[whole:], prints[whole:]
        if len(bucket) and (found := links(bucket, prints)):
            yield found

    return run


def near_links(prints: DataFrame, distance: int = DISTANCE, piece: int = PIECE) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``print`` within
    ``distance`` bits of each other, directly or through others.

    Of ``distance + 2`` blocks of bits, two at least are equal in such a pair,
    so it meets in a bucket.  A bucket over ``piece`` fingerprints is cut into
    pieces, and every two pieces meet.
    """
    edges = [64 * k // (distance + 2) for k in range(distance + 3)]
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    masks = [x | y for x, y in combinations(blocks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    buckets = prints.select("print", F.posexplode(F.array(*[F.lit(m).cast("long") for m in signed])).alias("band", "mask")).select(
        "print", F.xxhash64("band", F.col("print").bitwiseAND(F.col("mask"))).alias("bucket"))
    large = buckets.groupBy("bucket").count().where(F.col("count") > piece).select(
        "bucket", F.ceil(F.col("count") / piece).alias("pieces"))
    own = F.pmod(F.xxhash64("print", F.lit("piece")), F.col("pieces"))
    split = buckets.join(large, "bucket", "left").select(
        "print", "bucket", own.alias("own"), F.explode(F.sequence(F.lit(0), F.coalesce("pieces", F.lit(1)) - 1)).alias("other"))
    met = split.select("print", F.when(F.col("own").isNull(), F.col("bucket")).otherwise(
        F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))).alias("bucket"))
    return met.repartition("bucket").sortWithinPartitions("bucket", "print").mapInArrow(_compare(distance), "a long, b long")


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest ``doc_id`` that links of at most
    ``distance`` differing bits lead to.

    Texts are taken whole.  Empty, blank and NULL texts share fingerprint zero,
    which links like any other.  Rows without a ``doc_id`` take part in links
    but name no component.  Other columns are ignored.
    """
    found = written(documents.select("doc_id", "text").mapInArrow(_fingerprints(shingle), "doc_id long, print long"), "fingerprints")
    prints = found.groupBy("print").agg(F.min("doc_id").alias("first"))
    joined = components(near_links(prints.select("print"), distance))
    named = written(prints.join(joined, prints["print"] == joined["node"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("component")), "components")
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return found.join(named.join(smallest, "component").select("print", "component_id"), "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(table(spark, tables_dir, "documents"))
