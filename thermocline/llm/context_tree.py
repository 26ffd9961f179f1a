"""Score texts with context-tree weighting over bytes.

A byte is eight binary choices.  For each choice, every context of up to
``DEPTH`` preceding bytes has a Krichevsky-Trofimov estimate, and the tree of
contexts mixes them by how well each predicted the training texts.

The tree is as large as the corpus makes it, so it stays in tables.  Contexts
that end in the same bytes form a branch; branches are weighted side by side
and only their few top levels meet in the driver.  What every worker holds are
the costs of the most frequent byte sequences; the others are joined.
"""

from __future__ import annotations

from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import row_key, stream, table, written

DEPTH = 5
#: Contexts that share this many last bytes are weighted in one task.
BRANCH = 2
#: Byte sequences and words that every worker holds; rarer ones are joined.
HELD_GRAMS = 1 << 20
HELD_WORDS = 100_000

_END = b"\n"
_HALF = np.log(0.5)
_BELOW = 8 * (DEPTH - BRANCH)


def _words(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().split()


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the texts and their end marks a number made of the
    byte and the ``DEPTH`` bytes before it, latest first, and where each text
    stops among them."""
    lead = _END * DEPTH
    data = np.frombuffer(lead + b"".join(t + _END + lead for t in texts), np.uint8)
    gram = np.zeros(len(data) - DEPTH, np.int64)
    for back in range(DEPTH + 1):
        gram = gram << 8 | data[DEPTH - back : len(data) - back]
    stops = np.cumsum([len(t) + 1 for t in texts])
    inside = np.ones(len(gram), bool)
    gaps = stops + DEPTH * np.arange(len(texts))
    for k in range(DEPTH):
        inside[gaps + k] = False
    return gram[inside], stops


def _count(batches):
    """How often words and grams occur: ``n`` in training texts, ``seen`` in all."""
    words: Counter[bytes] = Counter()

    def emit(word, gram, n, seen):
        return pa.RecordBatch.from_arrays(
            [pa.array(word, pa.binary()), *(pa.array(x, pa.int64()) for x in (gram, n, seen))], ["word", "gram", "n", "seen"])

    def emit_words():
        n = list(words.values())
        return emit(list(words), [None] * len(n), n, n)

    for batch in stream(batches, 16 << 20):
        split = [_words(t) for t in batch["text"].cast(pa.binary()).to_pylist()]
        learnt = [not h for h in batch["held_out"].to_pylist()]
        for w, learn in zip(split, learnt):
            if learn:
                words.update(w)
                words[b""] += 1                         # the end of a text
        for learn in (True, False):
            joined = [b" ".join(w) for w, x in zip(split, learnt) if x == learn]
            if joined:
                grams, n = np.unique(_grams(joined)[0], return_counts=True)
                yield emit(np.full(len(grams), None), grams, n * learn, n)
        if len(words) > 500_000:
            yield emit_words()
            words.clear()
    if words:
        yield emit_words()


def _log_gamma(x: np.ndarray) -> np.ndarray:
    low = np.log(x * (x + 1) * (x + 2) * (x + 3)) + np.log((x + 4) * (x + 5) * (x + 6) * (x + 7))
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - low


def _kt_log(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the estimator gives to a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def _climb(path: np.ndarray, zeros: np.ndarray, ones: np.ndarray, levels: int, total: np.ndarray | None = None):
    """Weigh contexts from the longest up.  ``path`` is sorted and loses a byte
    with each of the ``levels``; ``total`` is what the longest already have.
    Returns the log probabilities at the top, and for each level the first row,
    the weight and the estimate of its contexts."""
    found, below = [], None
    for level in range(levels + 1):
        start = np.flatnonzero(np.diff(path >> 8 * level, prepend=-1))
        z, o = np.add.reduceat(zeros, start), np.add.reduceat(ones, start)
        own = _kt_log(z, o)
        weight = np.ones(len(start))
        if below is not None:
            split = np.add.reduceat(total, np.searchsorted(below, start))
            total = np.logaddexp(_HALF + own, _HALF + split)
            weight = np.exp(_HALF + own - total)
        elif total is None:
            total = own
        found.append((start, weight, (o + 0.5) / (z + o + 1)))
        below = start
    return total, found


def _descend(levels, mixed: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mix the estimates from the shortest context down: chance of a one, and
    the weight left for longer contexts."""
    for start, weight, estimate in reversed(levels):
        size = np.diff(start, append=len(mixed))
        w = np.repeat(weight, size)
        mixed, left = mixed + left * w * np.repeat(estimate, size), left * (1 - w)
    return mixed, left


def _choices(gram: np.ndarray, n: np.ndarray):
    """The eight binary choices behind each gram: row order, sorted paths of
    earlier bits and context, the bit, and its counts."""
    byte, context = gram >> 8 * DEPTH, gram & ((1 << 8 * DEPTH) - 1)
    for bit in range(8):
        path = (1 << bit | byte >> (8 - bit)) << 8 * DEPTH | context
        order = np.argsort(path, kind="stable")
        one = (byte[order] >> (7 - bit) & 1).astype(bool)
        yield order, path[order], one, np.where(one, 0, n[order]), np.where(one, n[order], 0)


def _whole(batches) -> pa.Table | None:
    found = [b for b in batches if b.num_rows]
    return pa.Table.from_batches(found) if found else None


def _branches(batches):
    """Log probability and counts of every branch at each binary choice."""
    rows = _whole(batches)
    if rows is None:
        return
    for _, path, _, zeros, ones in _choices(rows["gram"].to_numpy(), rows["n"].to_numpy()):
        total, levels = _climb(path, zeros, ones, DEPTH - BRANCH)
        start = levels[-1][0]
        yield pa.RecordBatch.from_arrays(
            [pa.array(path[start] >> _BELOW), pa.array(total), pa.array(np.add.reduceat(zeros, start)), pa.array(np.add.reduceat(ones, start))],
            ["path", "total", "zeros", "ones"])


def _costs(shared):
    """Log10 probability of the last byte of every gram after the others."""
    def run(batches):
        rows = _whole(batches)
        if rows is None:
            return
        tops, mixed, left = shared.value
        cost = np.zeros(len(rows))
        for order, path, one, zeros, ones in _choices(rows["gram"].to_numpy(), rows["n"].to_numpy()):
            top = np.searchsorted(tops, path >> _BELOW)
            chance, _ = _descend(_climb(path, zeros, ones, DEPTH - BRANCH)[1], mixed[top], left[top])
            chance = np.clip(chance, 1e-12, 1 - 1e-12)
            cost[order] += np.log10(np.where(one, chance, 1 - chance))
        for batch in pa.table({"gram": rows["gram"], "seen": rows["seen"], "cost": cost}).to_batches(1 << 16):
            yield batch

    return run


def gram_costs(grams: DataFrame) -> DataFrame:
    """``gram``, ``seen`` and ``cost`` for all ``grams`` (``gram``, ``n``, ``seen``).

    The driver gets one row per branch and binary choice, at most 256 ** BRANCH
    times 255 whatever the size of the corpus."""
    dealt = grams.select("gram", "n", "seen").repartition(F.shiftright("gram", _BELOW).bitwiseAND((1 << 8 * BRANCH) - 1))
    tops = dealt.mapInArrow(_branches, "path long, total double, zeros long, ones long").toArrow().sort_by("path")
    path, total, zeros, ones = (tops[c].to_numpy() for c in ("path", "total", "zeros", "ones"))
    mixed, left = np.zeros(len(path)), np.ones(len(path))
    if len(path):
        mixed, left = _descend(_climb(path, zeros, ones, BRANCH, total)[1][1:], mixed, left)
    shared = grams.sparkSession.sparkContext.broadcast((path, mixed, left))
    return written(dealt.mapInArrow(_costs(shared), "gram long, seen long, cost double"), "costs")


class HeldCosts:
    """Hash tables from gram to cost; what finds its slot taken goes to the next table."""

    def __init__(self, grams: np.ndarray, costs: np.ndarray):
        self.tables = []
        while len(grams):
            shift = np.uint64(62 - int(np.ceil(np.log2(len(grams)))))
            factor = np.uint64(0x9E3779B97F4A7C15 + 2 * len(self.tables))
            slot = (grams.astype(np.uint64) * factor) >> shift
            held, cost = np.full(1 << (64 - int(shift)), -1), np.zeros(1 << (64 - int(shift)), np.float32)
            held[slot], cost[slot] = grams, costs
            out = held[slot] != grams
            self.tables.append((factor, shift, held, cost))
            grams, costs = grams[out], costs[out]

    def score(self, texts: list[bytes]) -> tuple[np.ndarray, list[np.ndarray]]:
        """Log10 probability of each text with its end, without the grams that
        are not held, and those grams."""
        gram, stops = _grams(texts)
        cost, open_ = np.zeros(len(gram)), np.arange(len(gram))
        for factor, shift, held, costs in self.tables:
            slot = (gram[open_].astype(np.uint64) * factor) >> shift
            hit = held[slot] == gram[open_]
            cost[open_[hit]] = costs[slot[hit]]
            open_ = open_[~hit]
        return np.add.reduceat(cost, np.r_[0, stops[:-1]]), np.split(gram[open_], np.searchsorted(open_, stops[:-1]))


def frequent(costs: DataFrame, limit: int) -> HeldCosts:
    """The costs of the most frequent grams, ``limit`` at most."""
    size = F.floor(F.log2("seen") * 8)
    least, total = None, 0
    for row in sorted(costs.groupBy(size.alias("size")).count().collect(), reverse=True):    # a few hundred sizes
        total += row["count"]
        if total > limit:
            break
        least = row["size"]
    if least is None:
        return HeldCosts(np.zeros(0, np.int64), np.zeros(0))
    held = costs.where(size >= least).select("gram", F.col("cost").cast("float").alias("cost")).toArrow()
    return HeldCosts(held["gram"].to_numpy(), held["cost"].to_numpy())


def _score(shared):
    def run(batches):
        held, logs = shared.value
        for batch in stream(batches, 4 << 20):
            split = [_words(t) for t in batch["text"].cast(pa.binary()).to_pylist()]
            if not split:
                continue
            joined = [b" ".join(w) for w in split]
            scores, rare_grams = held.score(joined)
            base, known, rare = [], [], []
            for words in split:
                found = [logs.get(w) for w in words]
                base.append(sum(x for x in found if x is not None) + logs.get(b"", 0.0))
                rare.append([w for w, x in zip(words, found) if x is None])
                known.append(len(words) - len(rare[-1]) + (b"" in logs))
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], batch["row"], batch["held_out"], pa.array([len(w) + 1 for w in split], pa.int64()),
                pa.array([len(j) + 1 for j in joined], pa.int64()), pa.array(known, pa.int64()), pa.array(base, pa.float64()),
                pa.array(scores, pa.float64()), pa.array(rare, pa.list_(pa.binary())), pa.array(rare_grams, pa.list_(pa.int64())),
            ], ["doc_id", "row", "held_out", "n_tokens", "n_bytes", "held_known", "held_base", "held_score", "words", "grams"])

    return run


def _joined(scored: DataFrame, column: str, known: DataFrame, key: str, value: Column, name: str) -> DataFrame:
    """Per row, how many of the entries in ``column`` are known and the sum of their values."""
    entries = scored.dropDuplicates(["row"]).select("row", F.explode(column).alias(key)).groupBy("row", key).agg(F.count("*").alias("times"))
    return entries.join(known, key).groupBy("row").agg(F.sum("times").alias(f"{name}_n"), F.sum(F.col("times") * value).alias(name))


def held_out(doc_id: Column) -> Column:
    """One document in seven, by its id, is never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def score_documents(documents: DataFrame, held_grams: int = HELD_GRAMS, held_words: int = HELD_WORDS) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``n_tokens`` (words and
    the end), ``n_known``, ``train_tokens``, ``base_score``, ``score`` and
    ``bits_per_byte``.

    The words, A-Z lowered, count as joined by single spaces.  ``base_score``
    is their log10 probability by word counts with one added, ``score`` that of
    the context tree.  Both learn from the documents that are not held out;
    those without an id are learnt from.  NULL is empty.  Other columns are ignored.
    ``held_grams`` and ``held_words`` bound what workers hold, not the results.
    """
    docs = documents.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out"), row_key("doc_id", "text").alias("row"))
    counts = written(
        docs.select("text", "held_out").mapInArrow(_count, "word binary, gram long, n long, seen long")
        .groupBy("word", "gram").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen")), "counts")
    words = counts.where("word is not null").select("word", "n")
    train, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = words.orderBy(F.octet_length("word") > 0, F.desc("n"), "word").limit(held_words).toArrow()
    logs = dict(zip(top["word"].to_pylist(), np.log10(top["n"].to_numpy() + 1.0).tolist()))
    costs = gram_costs(counts.where("gram is not null"))
    shared = documents.sparkSession.sparkContext.broadcast((frequent(costs, held_grams), logs))
    scored = written(docs.mapInArrow(_score(shared), (
        "doc_id long, row long, held_out boolean, n_tokens long, n_bytes long, held_known long, held_base double, "
        "held_score double, words array<binary>, grams array<long>")), "scored")
    rare_words = _joined(scored, "words", words, "word", F.log10(F.col("n") + 1), "base")
    rare_grams = _joined(scored, "grams", costs, "gram", F.col("cost"), "tree")
    zero = F.lit(0)
    return scored.drop("words", "grams").join(rare_words, "row", "left").join(rare_grams, "row", "left").withColumn(
        "score", F.col("held_score") + F.coalesce("tree", zero)).select(
        "doc_id", "held_out", "n_tokens", (F.col("held_known") + F.coalesce("base_n", zero)).alias("n_known"),
        F.lit(train).cast("long").alias("train_tokens"),
        (F.col("held_base") + F.coalesce("base", zero) - F.col("n_tokens") * log10(train + distinct + 1)).alias("base_score"),
        "score", (-F.col("score") / log10(2) / F.col("n_bytes")).alias("bits_per_byte"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely a byte model and a word model find every document."""
    return score_documents(table(spark, tables_dir, "documents"))
