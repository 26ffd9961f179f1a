"""Compress vectors to one byte per part, by codebooks that are learnt exactly.

A part's distance to a codebook entry is a sum over its dimensions, and in whole
numbers a dimension has few different values.  So each block of vectors gets a
dictionary per dimension: the squared differences of its values to all entries
are tabulated once, and the parts' distances are rows of these tables added up.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import table, written
from .vectors import group_means, matrix, whole_vectors

PARTS = 4
ENTRIES = 256
ROUNDS = 4
COMPONENTS = 64

#: Rows whose distances to all entries are added up together.
_ROWS = 512


def dictionary(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values of a column, ascending, and each row's place among them."""
    least = int(column.min())
    span = int(column.max()) - least + 1
    if span > 16 * len(column) + 4096:
        return np.unique(column, return_inverse=True)
    above = column - least
    present = np.zeros(span, bool)
    present[above] = True
    return np.flatnonzero(present) + least, (np.cumsum(present) - 1)[above]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of the entry nearest to each row of ``parts``;
    of equally near ones, the lower index."""
    reach = max(int(np.abs(parts).max()), int(np.abs(entries).max()))
    number = np.int32 if parts.shape[1] * (2 * reach) ** 2 < 1 << 31 else np.int64
    tables = []
    for values, codes in map(dictionary, parts.T):
        away = values.astype(number)[:, None] - entries[:, len(tables)].astype(number)
        tables.append((away * away, codes))
    best, distance = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    for at in range(0, len(parts), _ROWS):
        rows = slice(at, at + _ROWS)
        total = sum(squares[codes[rows]] for squares, codes in tables)
        best[rows] = total.argmin(axis=1)
        distance[rows] = total.min(axis=1)
    return best, distance


def compress(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, components: int = COMPONENTS,
) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``label``, ``code`` (one byte per part) and ``error`` (squared
    distance to what the code stands for) of each usable vector, and the
    codebooks by part, entry and component.

    Components x of ``embedding`` become floor(1024 * x).  Vectors that are NULL,
    broken or not of ``components`` components are left out.  Codebooks start as
    the parts of the vectors with the least ids; with fewer vectors they are
    shorter.  In each round an entry moves to the floor of its parts' mean; an
    unused one stays.  Repeated rows count each time; NULL ids come last.
    """
    if entries > 256 or components % parts:
        raise ValueError("codebooks hold 256 entries at most, and parts are equally long")
    width = components // parts
    packed = written(whole_vectors(vectors, components), "vectors")
    start = packed.orderBy(F.col("vec_id").asc_nulls_last(), "packed").limit(entries).select("packed").toArrow()["packed"].combine_chunks()
    books = matrix(start, components).reshape(-1, parts, width).swapaxes(0, 1).astype(np.int64)
    size = books.shape[1]

    def coded(block: np.ndarray, books: np.ndarray):
        for part, book in enumerate(books):
            piece = block[:, part * width : (part + 1) * width]
            yield part, piece, *nearest(piece, book)

    for _ in range(rounds):
        def assign(block: np.ndarray, books: np.ndarray = books.copy()):
            for part, piece, best, distance in coded(block, books):
                yield part * size + best, piece, distance

        for group, (mean, _) in group_means(packed, components, width, assign).items():
            books[group // size, group % size] = mean

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                _, _, best, distance = zip(*coded(matrix(batch["packed"], components), books))
                codes = np.column_stack(best).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"], batch["label"], pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(sum(distance))],
                    ["vec_id", "label", "code", "error"])

    label = packed.schema["label"].dataType.simpleString()
    return packed.mapInArrow(run, f"vec_id long, label {label}, code binary, error long"), books


def restore(codes: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id`` and ``restored``, the whole-number components that each
    ``code`` stands for; a NULL code gives NULL."""

    def run(batches):
        for batch in batches:
            found = [c and np.concatenate([book[i] for book, i in zip(books, c)]) for c in batch["code"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(found, pa.list_(pa.int64()))], ["vec_id", "restored"])

    return codes.select("vec_id", "code").mapInArrow(run, "vec_id long, restored array<long>")


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every embedding, its error and that of all with its label."""
    codes, books = compress(table(spark, tables_dir, "embeddings"))
    codes = written(codes, "codes")
    # A label may hold a third of all rows: 16 salts spread them.
    salted = codes.withColumn("salt", F.pmod(F.xxhash64("vec_id", "code"), F.lit(16)).cast("int"))
    totals = codes.groupBy("label").agg(F.sum("error").alias("label_error")).select(
        F.col("label").alias("of"), "label_error", F.explode(F.sequence(F.lit(0), F.lit(15))).alias("slot"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return salted.join(totals, F.col("label").eqNullSafe(F.col("of")) & (F.col("salt") == F.col("slot"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
