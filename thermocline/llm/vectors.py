"""Integer vectors that tasks read as numpy matrices, and exact means of groups
of them."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 1024
#: Squared distances of longer components might not fit 64 bits.
_LARGEST = 1 << 27


def matrix(packed: pa.Array, size: int) -> np.ndarray:
    """The packed vectors of a batch, one per row."""
    if not len(packed):
        return np.zeros((0, size), np.int32)
    return np.frombuffer(packed.buffers()[2], np.int32, len(packed) * size, 4 * size * packed.offset).reshape(-1, size)


def whole_vectors(vectors: DataFrame, size: int, scale: int = SCALE) -> DataFrame:
    """``vec_id``, ``label`` and ``packed``, the components floor(``scale`` * x)
    of ``embedding`` as 32-bit integers.

    Leaves out vectors that are NULL, hold a NULL, NaN or infinite component, or
    have another number of components than ``size``.  A component too large for
    exact distances stops the job.
    """

    def run(batches: Iterable[pa.RecordBatch]):
        for batch in batches:
            batch = batch.filter(pa.compute.fill_null(pa.compute.equal(pa.compute.list_value_length(batch["embedding"]), size), False))
            parts = batch["embedding"].flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
            usable = np.isfinite(parts).all(axis=1)
            scaled = np.floor(scale * parts[usable])
            if scaled.size and np.abs(scaled).max() > _LARGEST:
                raise ValueError(f"vectors with components beyond {_LARGEST // scale} are not supported")
            rows = scaled.astype(np.int32)
            kept = batch.filter(pa.array(usable))
            yield pa.RecordBatch.from_arrays(
                [kept["vec_id"], kept["label"], pa.array([r.tobytes() for r in rows], pa.binary())], ["vec_id", "label", "packed"])

    given = vectors.select(F.col("vec_id").cast("long"), "label", "embedding")
    label = given.schema["label"].dataType.simpleString()
    return given.mapInArrow(run, f"vec_id long, label {label}, packed binary")


def group_means(
    packed: DataFrame, size: int, width: int,
    assign: Callable[[np.ndarray], Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]],
) -> dict[int, tuple[list[int], int]]:
    """Componentwise floor(sum / count) and the total distance of each group.

    ``assign`` takes a matrix of vectors and gives triples: the group of every
    row, ``width`` components of it, and its distance.  Every task sums up its
    own rows, so what is shuffled grows with the groups and not with the rows.
    The groups' number bounds what the driver gets.
    """

    def run(batches: Iterable[pa.RecordBatch]):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            for groups, parts, distance in assign(matrix(batch["packed"], size)):
                order = np.argsort(groups, kind="stable")
                ordered = groups[order]
                starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
                rows = np.column_stack([np.ones(len(parts), np.int64), distance, parts])[order]
                for group, total in zip(ordered[starts].tolist(), np.add.reduceat(rows, starts, axis=0)):
                    sums[group] = sums[group] + total if group in sums else total
        yield pa.RecordBatch.from_arrays(
            [pa.array([*sums], pa.int32()), pa.array([s.tolist() for s in sums.values()], pa.list_(pa.int64()))], ["group", "sums"])

    partial = packed.select("packed").mapInArrow(run, "group int, sums array<long>")
    exact = [F.sum(F.get("sums", F.lit(i)).cast("decimal(20,0)")) for i in range(width + 2)]
    rows = partial.groupBy("group").agg(F.array(*exact).alias("sums")).collect()
    found = {r.group: [int(s) for s in r.sums] for r in rows}
    return {group: ([s // count for s in sums], distance) for group, (count, distance, *sums) in found.items()}
