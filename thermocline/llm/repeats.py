"""Cut text that the corpus holds more than once: every byte covered by a
``width``-byte string that also starts somewhere else.

A rule on the content alone picks the same spot, an anchor, in equal strings.
So only anchors travel: those whose surroundings are equal settle by hash, and
only where equal passages begin or end do short contexts meet in a suffix
array, which finds how far any two of them agree on both sides.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import row_key, spare_name, stream, table, written
from .suffixes import common_prefixes, suffix_array

WIDTH = 200
#: Contexts of one anchor that one suffix array takes; beyond it, strings settle by hash.
CLASS_LIMIT = 5000

_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_LOW = np.uint64(_BLOCK - 1)
_SETTLED = 1 << 62          # flag in `place`: known to be repeated
_FOUND = "row long, anchor long, first long, last long"


def _powers(base: int) -> np.ndarray:
    steps = np.full(_BLOCK, base % 2**64, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class _Hasher:
    """Hashes of any substring of a block from prefix sums, modulo 2**64."""

    up, down = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))
    byte = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def __init__(self, block: np.ndarray):
        self.sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(self.byte[block] * self.down[: len(block)], out=self.sums[1:])

    def __call__(self, start: np.ndarray | slice, stop: np.ndarray | slice) -> np.ndarray:
        x = (self.sums[stop] - self.sums[start]) * self.up[start]
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return x ^ (x >> np.uint64(29))


def anchors(text: bytes, width: int = WIDTH) -> Iterator[tuple[np.ndarray, ...]]:
    """For each block of ``text``: anchor hash, hash of everything its strings
    cover, anchor position, and first and last start of those strings.

    The anchor of a string is the last smallest hash among its substrings of
    half its width, so equal strings have it at the same place.
    """
    half = width // 2
    among = width - half + 1
    for base in range(0, len(text) - width + 1, _BLOCK - width + 1):
        block = np.frombuffer(text, np.uint8, min(_BLOCK, len(text) - base), base)
        n = len(block)
        hasher = _Hasher(block)
        hashes = hasher(slice(0, n - half + 1), slice(half, n + 1))
        least = (hashes & ~_LOW) | (_LOW - np.arange(len(hashes), dtype=np.uint64))
        span = 1
        while 2 * span <= among:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        least = np.minimum(least[: n - width + 1], least[among - span :])
        at = (_LOW - (least & _LOW)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(at)) + 1
        first, last = np.r_[0, cuts], np.r_[cuts, len(at)] - 1
        at = at[first]
        yield hashes[at], hasher(first, last + width), at + base, first + base, last + base


def _collect_anchors(width: int):
    """Anchors of each text.  Of equal surroundings within one batch a single
    one travels on, marked as repeated; the others are settled at once."""

    def run(batches):
        for batch in stream(batches, 32 << 20):
            parts = []
            for row, text in zip(batch["row"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
                for anchor, around, at, first, last in anchors(text, width):
                    place = (at << 20) | ((at - first) << 10) | (last - first)
                    parts.append((anchor.view(np.int64), around.view(np.int64), np.full(len(at), row), place))
            if not parts:
                continue
            anchor, around, row, place = map(np.concatenate, zip(*parts))
            order = np.lexsort((around, anchor))
            anchor, around, row, place = anchor[order], around[order], row[order], place[order]
            again = np.r_[False, (anchor[1:] == anchor[:-1]) & (around[1:] == around[:-1])]
            place[again | np.r_[again[1:], False]] |= _SETTLED
            anchor[again] = row[again]                  # settled ones go anywhere, evenly
            around[again] = 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (anchor, around, row, place, again)], ["anchor", "around", "row", "place", "passes"])

    return run


def _settle_anchors(batches):
    """Over anchors in order: starts of strings that are surely repeated, and
    the places where strings of one anchor have different surroundings."""

    def emit(t, lo, hi):
        anchor, around, row, place, passes = (x[lo - (lo > 0) : hi + 1] for x in t)
        own = slice(int(lo > 0), int(lo > 0) + hi - lo)
        live = ~passes
        same = (anchor[1:] == anchor[:-1]) & live[1:] & live[:-1]
        equal = same & (around[1:] == around[:-1])
        no = [False]
        full = (np.r_[no, equal] | np.r_[equal, no] | ((place & _SETTLED) > 0))[own]
        edge = (np.r_[no, same & ~equal] | np.r_[same & ~equal, no])[own]
        anchor, row, place = anchor[own], row[own], place[own] & (_SETTLED - 1)
        at = place >> 20
        first = at - ((place >> 10) & 1023)
        last = first + (place & 1023)
        none = np.zeros(hi - lo, bool)
        return pa.RecordBatch.from_arrays([
            pa.array(np.r_[row[full], row[edge]]),
            pa.array(np.r_[anchor[full], anchor[edge]], mask=np.r_[~none[full], none[edge]]),
            pa.array(np.r_[first[full], at[edge]]),
            pa.array(np.r_[last[full], at[edge]]),
        ], ["row", "anchor", "first", "last"])

    held = None                                         # the last two rows: one done, one still open
    for batch in batches:
        now = [batch[c].to_numpy(zero_copy_only=False) for c in ("anchor", "around", "row", "place", "passes")]
        lo = 0
        if held is not None:
            lo = len(held[0]) - 1
            now = [np.r_[a, b] for a, b in zip(held, now)]
        if len(now[0]) - 1 > lo:
            yield emit(now, lo, len(now[0]) - 1)
        held = [x[-2:] for x in now]
    if held is not None:
        yield emit(held, len(held[0]) - 1, len(held[0]))


def _branches(sides: list[bytes], width: int) -> list[list[tuple[int, int]]]:
    """For each string the nodes of the prefix tree on its way down at which
    strings part, as (node, depth), the root left out."""
    order = sorted(range(len(sides)), key=sides.__getitem__)
    letters = np.frombuffer(b"".join(sides[i].ljust(width, b"\0") for i in order), np.uint8).reshape(-1, width)
    sizes = np.array([len(sides[i]) for i in order])
    differ = np.c_[letters[1:] != letters[:-1], np.ones(len(order) - 1, bool)].argmax(1)
    shared = np.minimum(differ, np.minimum(sizes[1:], sizes[:-1])).tolist()
    ways: list[list[tuple[int, int]]] = [[] for _ in sides]
    path: list[list[int]] = []                          # open nodes: name, depth, first place
    closed: list[tuple[int, int, int, int]] = []
    for place, depth in enumerate([*shared, 0]):
        start = place
        while path and path[-1][1] > depth:
            name, down, start = path.pop()
            closed.append((down, name, start, place))
        if depth and (not path or path[-1][1] < depth):
            path.append([len(closed) + len(path), depth, start])
    for name, (down, _, start, stop) in enumerate(sorted(closed)):
        for place in range(start, stop + 1):
            ways[order[place]].append((name, down))
    return ways


def shared_starts(left: list[bytes], right: list[bytes], core: int, width: int) -> list[list[tuple[int, int]]]:
    """Contexts agree on ``core`` bytes and are followed to the left (reversed)
    and right.  For each context, the ranges of distances to the left at which
    a string of ``width`` bytes starts that another context has as well.

    Each context becomes a short word: its tree nodes on the left from the far
    one inwards, a middle mark, its nodes on the right outwards.  In the suffix
    array of all words, neighbours agree the longest.
    """
    side = width - core
    word, depths, owner, ends = [], [], [], 0
    lefts, rights = _branches(left, side), _branches(right, side)
    middle = 2 * len(left)
    for i, (a, b) in enumerate(zip(lefts, rights)):
        symbols = [*[(name, -down) for name, down in reversed(a)], (middle, 0), *[(middle + 1 + name, down) for name, down in b]]
        word += [s for s, _ in symbols] + [2 * middle + i]
        depths += [d for _, d in symbols] + [None]
        owner += [i] * (len(symbols) + 1)
    order = suffix_array(word)
    shared = [*common_prefixes(word, order), 0]
    found: list[list[tuple[int, int]]] = [[] for _ in left]
    for k, at in enumerate(order):
        length = max(shared[k], shared[k + 1])
        if length and depths[at] is not None and depths[at] <= 0:
            reach = depths[at + length - 1]
            if reach >= 0 and side - reach <= -depths[at]:
                found[owner[at]].append((side - reach, -depths[at]))
    return found


def _match_contexts(width: int):
    """Suffix arrays over whole anchors of a sorted partition."""
    half = width // 2

    def solve(rows):
        out = []
        lo = 0
        for hi in range(1, len(rows) + 1):
            if hi == len(rows) or rows[hi][0] != rows[lo][0]:
                group = list(dict.fromkeys(rows[lo:hi]))
                if len(group) > 1:
                    found = shared_starts([g[3][::-1] for g in group], [g[4] for g in group], half, width)
                    out += [(g[1], g[2] - far, g[2] - near) for g, spans in zip(group, found) for near, far in spans]
                lo = hi
        row, first, last = zip(*out) if out else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (row, first, last)], ["row", "first", "last"])

    def run(batches):
        rows: list[tuple] = []
        for batch in batches:
            rows += zip(*(batch[c].to_pylist() for c in ("anchor", "row", "first", "left", "right")))
            whole = len(rows)
            while whole and rows[whole - 1][0] == rows[-1][0]:
                whole -= 1
            if whole:
                yield solve(rows[:whole])
                rows = rows[whole:]
        if rows:
            yield solve(rows)

    return run


def _keep(text: bytes, starts, width: int) -> tuple[list[bytes], int, int]:
    """What is left of ``text``, how many bytes go, and in how many runs."""
    kept, removed, runs, stop = [], 0, 0, 0
    for first, last in sorted((s["first"], s["last"]) for s in starts):
        if first > stop or not runs:
            runs += 1
            kept.append(text[stop:first])
            stop = first
        removed += max(0, last + width - stop)
        stop = max(stop, last + width)
    return [*kept, text[stop:]], removed, runs


def _cut(width: int):
    def run(batches):
        for batch in stream(batches):
            out = []
            for text, starts in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["starts"].to_pylist()):
                parts, removed, runs = _keep(text, starts or (), width)
                kept = b"".join(parts)
                out.append((len(text), removed, runs, hashlib.sha256(kept).hexdigest(), kept))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(x, k) for x, k in zip(zip(*out), kinds))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return run


def repeated_starts(texts: DataFrame, width: int = WIDTH, class_limit: int = CLASS_LIMIT) -> DataFrame:
    """``row`` and ``starts``, the ranges in which repeated strings start, of
    each of ``texts`` (``row``, ``text``) that has any."""
    if width % 2 or not 4 <= width <= 1000:
        raise ValueError("width must be even and from 4 to 1000")
    half = width // 2
    found = written(
        texts.where(F.octet_length("text") >= width).select("row", "text")
        .mapInArrow(_collect_anchors(width), "anchor long, around long, row long, place long, passes boolean")
        .repartition("anchor").sortWithinPartitions("anchor", "passes", "around")
        .mapInArrow(_settle_anchors, _FOUND), "anchors")
    places = found.where("anchor is not null")
    crowded = places.groupBy("anchor").count().where(F.col("count") > class_limit).select("anchor", F.lit(True).alias("crowded"))
    raw = F.encode("text", "UTF-8")
    near = (
        places.join(crowded, "anchor", "left").join(texts.select("row", "text").dropDuplicates(["row"]), "row")
        .select("anchor", "row", "first", "crowded", F.greatest(F.lit(0), F.col("first") - half).alias("from"), raw.alias("bytes"))
        .select("anchor", "row", "first", "crowded", "from",
                F.expr(f"substring(bytes, int(from + 1), int(first - from + {width}))").alias("bytes"))
    )
    before = F.col("first") - F.col("from")
    contexts = near.where("crowded is null").select(
        "anchor", "row", "first", F.substring("bytes", F.lit(1), before.cast("int")).alias("left"),
        F.substring("bytes", (before + half + 1).cast("int"), F.lit(half)).alias("right"))
    matched = (
        contexts.repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(_match_contexts(width), "row long, first long, last long"))
    strings = (
        near.where("crowded").where(F.octet_length("bytes") >= width)
        .select("anchor", "row", "from", "bytes", F.explode(F.sequence(F.lit(0), F.octet_length("bytes") - width)).alias("skip"))
        .select("anchor", "row", (F.col("from") + F.col("skip")).alias("first"),
                F.xxhash64(F.substring("bytes", F.col("skip") + 1, F.lit(width))).alias("string")))
    often = strings.groupBy("anchor", "string").count().where("count > 1").select("anchor", "string")
    hashed = strings.join(often, ["anchor", "string"]).select("row", "first", F.col("first").alias("last"))
    return (
        found.where("anchor is null").select("row", "first", "last").unionByName(matched).unionByName(hashed)
        .groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("starts")))


def cut_repeats(documents: DataFrame, width: int = WIDTH, class_limit: int = CLASS_LIMIT) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (removed runs), ``kept_sha256`` and the remaining bytes ``kept``.

    Every text is taken whole as UTF-8; matches stay within one document each
    and are judged on the input.  A NULL text is empty.  Repeated rows are
    copies of each other and lose all they share.  Other columns are ignored.
    ``width`` is even, 4 to 1000.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row", row_key("doc_id", "text"))
    return texts.join(repeated_starts(texts, width, class_limit), "row", "left").select("doc_id", "text", "starts").mapInArrow(
        _cut(width), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def without_repeats(documents: DataFrame, width: int = WIDTH) -> DataFrame:
    """The documents, all columns, with the repeated strings cut from ``text``.
    Characters that a cut leaves incomplete go as well."""
    row, found = spare_name(documents, "row"), spare_name(documents, "starts")
    keyed = documents.withColumn(row, row_key("doc_id", F.coalesce("text", F.lit(""))))
    starts = repeated_starts(keyed.select(F.col(row).alias("row"), "text"), width).select(
        F.col("row").alias(row), F.col("starts").alias(found))

    @F.pandas_udf("string")
    def cut(text: pd.Series, starts: pd.Series) -> pd.Series:
        return pd.Series([
            t if s is None else b"".join(_keep(t.encode(), s, width)[0]).decode("utf-8", "ignore") for t, s in zip(text, starts)],
            dtype=object)

    return keyed.join(starts, row, "left").withColumn("text", cut("text", found)).drop(row, found)


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document once repeated 200-byte strings are cut."""
    return cut_repeats(table(spark, tables_dir, "documents")).drop("kept")
