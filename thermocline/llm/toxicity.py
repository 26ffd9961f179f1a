"""Find toxic documents with a small bidirectional gated recurrent network.

Each word enters as itself and by its characters.  Attention picks the words
that matter in a window, and the worst of all overlapping windows speaks for
its document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import stream, table, written

WINDOW, STRIDE = 32, 24
#: Labelled documents to learn from at most, and the characters in all of their texts.
SAMPLE, SAMPLE_CHARS = 8000, 16_000_000
THRESHOLD = 0.7

_BUCKETS, _SIZE, _STATE = 1 << 15, 12, 8
_RUN = 5
_MARKS = b".,;:!?\"'()[]*#%$&|-"
#: Words that a worker remembers before it starts afresh.
_REMEMBERED = 600_000


def features(word: bytes) -> list[int]:
    """Buckets of a word and of its character runs."""
    word = word.strip(_MARKS) or word
    framed = b"<" + word + b">"
    crc, size = zlib.crc32, _BUCKETS - 1
    return [1 + crc(word) % size, *[1 + crc(framed[i : i + _RUN]) % size for i in range(max(1, len(framed) - _RUN + 1))]]


def words_of(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().split()


def windows(numbers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the word numbers of each text, padded with 0, one at
    least per text, and the text that each belongs to."""
    rows, owner = [], []
    for k, own in enumerate(numbers):
        count = 1 + max(0, -(-(len(own) - WINDOW) // STRIDE))
        padded = np.zeros((count - 1) * STRIDE + WINDOW, np.int32)
        padded[: len(own)] = own
        rows.append(np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE])
        owner.append(np.full(count, k))
    return np.concatenate(rows), np.concatenate(owner)


def _gather(rows: np.ndarray, to: np.ndarray, size: int) -> np.ndarray:
    """Sums of the ``rows`` that go to each of ``size`` places."""
    out = np.zeros((size, rows.shape[1]), rows.dtype)
    order = np.argsort(to, kind="stable")
    starts = np.flatnonzero(np.r_[True, np.diff(to[order]) > 0])
    out[to[order[starts]]] = np.add.reduceat(rows[order], starts)
    return out


def _sigmoid(x):
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Network:
    """Columns are windows; gates come in the order update, reset, candidate."""

    def __init__(self, seed: int = 5):
        r = np.random.default_rng(seed)
        n = lambda *shape, scale: (scale * r.standard_normal(shape)).astype(np.float32)
        self.p = {
            "embed": n(_BUCKETS, _SIZE, scale=0.3), "input": n(2, 3 * _STATE, _SIZE, scale=0.3), "bias": np.zeros((2, 3 * _STATE), np.float32),
            "recur": n(2, 3 * _STATE, _STATE, scale=0.3), "attend": n(2 * _STATE, scale=0.3), "out": n(2 * _STATE, scale=0.3), "base": np.zeros(1, np.float32),
        }
        self.scale, self.shift = 1.0, 0.0

    def gates(self, words: list[list[int]]) -> np.ndarray:
        """What each word, given by its buckets, adds to the gates of both directions."""
        sizes = np.array([len(w) for w in words])
        flat = self.p["embed"][np.concatenate(words)]
        mean = np.add.reduceat(flat, np.r_[0, np.cumsum(sizes)[:-1]]) / np.sqrt(sizes)[:, None]
        return np.concatenate([mean @ self.p["input"][d].T + self.p["bias"][d] for d in (0, 1)], 1), mean, sizes

    def forward(self, gates: np.ndarray, at: np.ndarray, keep: bool = False):
        """Logit of each window; ``at`` are rows of ``gates``, row 0 is padding."""
        count, steps = at.shape
        states = np.zeros((steps, 2 * _STATE, count), np.float32)
        saved = []
        for d in (0, 1):
            own, recur = gates[:, 3 * _STATE * d : 3 * _STATE * (d + 1)], self.p["recur"][d]
            h = np.zeros((_STATE, count), np.float32)
            for t in range(steps) if d == 0 else range(steps - 1, -1, -1):
                x, u = np.ascontiguousarray(own[at[:, t]].T), recur @ h
                both = _sigmoid(x[: 2 * _STATE] + u[: 2 * _STATE])
                z, r = both[:_STATE], both[_STATE:]
                c = np.tanh(x[2 * _STATE :] + r * u[2 * _STATE :])
                new = c + z * (h - c)
                if keep:
                    saved.append((d, t, h, z, r, c, u[2 * _STATE :]))
                h = states[t, _STATE * d : _STATE * (d + 1)] = new
        weight = np.einsum("tsc,s->tc", states, self.p["attend"])
        weight[(at == 0).T] = -30
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = np.einsum("tsc,tc->sc", states, weight)
        logit = self.p["out"] @ pooled + self.p["base"]
        return (logit, states, weight, pooled, saved) if keep else logit

    def gradients(self, words: list[list[int]], at: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        p, g = self.p, {k: np.zeros_like(v) for k, v in self.p.items()}
        gates, mean, sizes = self.gates(words)
        logit, states, weight, pooled, saved = self.forward(gates, at, True)
        error = (_sigmoid(logit) - label) / len(label)
        g["base"][0], g["out"] = error.sum(), pooled @ error
        d_pooled = p["out"][:, None] * error
        d_weight = np.einsum("tsc,sc->tc", states, d_pooled)
        d_weight = weight * (d_weight - (weight * d_weight).sum(0))
        g["attend"] = np.einsum("tsc,tc->s", states, d_weight)
        d_states = weight[:, None] * d_pooled + p["attend"][:, None] * d_weight[:, None]
        d_steps, carry = np.zeros((len(states), label.size, gates.shape[1]), gates.dtype), [0.0, 0.0]
        for d, t, h, z, r, c, u in reversed(saved):
            dh = d_states[t, _STATE * d : _STATE * (d + 1)] + carry[d]
            dc = dh * (1 - z) * (1 - c * c)
            dz, dr = dh * (h - c) * z * (1 - z), dc * u * r * (1 - r)
            du = np.concatenate([dz, dr, dc * r])
            carry[d] = dh * z + p["recur"][d].T @ du
            g["recur"][d] += du @ h.T
            d_steps[t, :, 3 * _STATE * d : 3 * _STATE * (d + 1)] = np.concatenate([dz, dr, dc]).T
        d_gates = _gather(d_steps.reshape(-1, gates.shape[1]), at.T.ravel(), len(gates))
        d_mean = np.zeros_like(mean)
        for d in (0, 1):
            own = d_gates[:, 3 * _STATE * d : 3 * _STATE * (d + 1)]
            g["input"][d], g["bias"][d] = own.T @ mean, own.sum(0)
            d_mean += own @ p["input"][d]
        g["embed"] = _gather(np.repeat(d_mean / np.sqrt(sizes)[:, None], sizes, 0), np.concatenate(words), len(p["embed"]))
        return g

    def probability(self, logit: np.ndarray) -> np.ndarray:
        return _sigmoid(self.scale * logit + self.shift)


def _tellings(found: Iterable[set[int]], label: np.ndarray) -> np.ndarray:
    """How much more often each bucket occurs in toxic texts, as a log ratio."""
    seen = np.zeros((2, _BUCKETS))
    for buckets, y in zip(found, label):
        seen[int(y), list(buckets)] += 1
    share = (seen + 0.5) / (np.bincount(label.astype(int), minlength=2)[:, None] + 1)
    return np.log(share[1] / share[0]) * (seen[1] > 1)


def train(texts: list[str], labels: list[int], steps: int = 600, batch: int = 150) -> Network:
    """Fit on whole labelled texts.  A label says nothing about where a text is
    toxic, so at first the window with the most telling word stands for it,
    later the one that the network finds worst."""
    net, r = Network(), np.random.default_rng(11)
    label = np.array(labels, np.float32)
    if len(set(labels)) < 2:
        net.scale, net.shift = 0.0, 4.0 if labels and labels[0] else -4.0
        return net
    number: dict[bytes, int] = {b"": 0}
    split = [np.array([number.setdefault(w, len(number)) for w in words_of(t)], np.int32) for t in texts]
    buckets = [[0], *(features(w) for w in list(number)[1:])]
    at, owner = windows(split)
    telling = _tellings(({b for w in set(s.tolist()) for b in buckets[w]} for s in split), label)
    best_word = np.array([telling[b].max() for b in buckets])
    worth = best_word[at].max(1)
    clean = np.flatnonzero(label[owner] == 0)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.p.items()}

    def worst(value):
        order = np.lexsort((value, owner))
        return order[np.r_[owner[order][1:] != owner[order][:-1], True]]

    def judge_all():
        gates = net.gates(buckets)[0]
        return np.concatenate([net.forward(gates, at[i : i + 8192]) for i in range(0, len(at), 8192)])

    last, hard = worst(worth), clean
    for step in range(steps):
        if step and step % (steps // 3) == 0:
            value = judge_all()
            last = worst(value)
            hard = clean[np.argsort(-value[clean], kind="stable")[: max(batch, len(clean) // 20)]]
        toxic = last[label[owner[last]] == 1]
        pick = np.r_[r.choice(toxic, batch // 3), r.choice(clean, batch // 3), r.choice(hard, batch // 3)]
        used, local = np.unique(np.r_[0, at[pick].ravel()], return_inverse=True)
        found = net.gradients([buckets[i] for i in used], local[1:].reshape(-1, WINDOW), label[owner[pick]])
        rate = 0.01 * min(1, 2 * (1 - step / steps))
        for k, g in found.items():
            m, v = moments[k]
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            net.p[k] -= rate * (m / (1 - 0.9 ** (step + 1))) / (np.sqrt(v / (1 - 0.99 ** (step + 1))) + 1e-6)
    value = judge_all()
    top = value[worst(value)]                           # in the order of texts
    for _ in range(3000):                               # from the worst window to the whole text
        error = net.probability(top) - label
        net.scale -= 0.05 * float((error * top).mean() + 0.001 * net.scale)
        net.shift -= 0.05 * float(error.mean())
    return net


class _Scorer:
    """A network with the words that a worker has met."""

    held: dict[int, _Scorer] = {}

    def __init__(self, net: Network):
        self.net = net
        self.forget()

    def forget(self) -> None:
        self.number: dict[bytes, int] = {b"": 0}
        self.gates = np.zeros((_REMEMBERED // 4, 6 * _STATE), np.float32)
        self.gates[:1] = self.net.gates([[0]])[0]

    def score(self, texts: list[str | None]) -> np.ndarray:
        if len(self.number) > _REMEMBERED:
            self.forget()
        split = [words_of(t) for t in texts]
        new = sorted({w for s in split for w in s} - self.number.keys())
        if new:
            first = len(self.number)
            self.number.update(zip(new, range(first, first + len(new))))
            if len(self.number) > len(self.gates):
                grown = np.zeros((max(2 * len(self.gates), len(self.number)), self.gates.shape[1]), np.float32)
                grown[: len(self.gates)] = self.gates
                self.gates = grown
            self.gates[first : first + len(new)] = self.net.gates([features(w) for w in new])[0]
        find = self.number.__getitem__
        at, owner = windows([np.fromiter(map(find, s), np.int32, len(s)) for s in split])
        logit = np.concatenate([self.net.forward(self.gates, at[i : i + 4096]) for i in range(0, len(at), 4096)])
        top = np.maximum.reduceat(logit, np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]]))
        return self.net.probability(top).astype(np.float64)


def _score(shared):
    def run(batches):
        if shared.id not in _Scorer.held:
            _Scorer.held = {shared.id: _Scorer(shared.value)}
        scorer = _Scorer.held[shared.id]
        for batch in stream(batches, 4 << 20):
            if batch.num_rows:
                found = scorer.score(batch["text"].to_pylist())
                yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["held_out"], pa.array(found)], ["doc_id", "held_out", "score"])

    return run


class _Shared:
    """A broadcast network under a name that workers can tell apart."""

    def __init__(self, broadcast, name: int):
        self.broadcast, self.id = broadcast, name

    @property
    def value(self) -> Network:
        return self.broadcast.value


def held_out(doc_id: Column) -> Column:
    """Labels of one document in three, by its id, are never learnt."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, sample: int, sample_chars: int) -> list[tuple[str, int]]:
    """Whole texts and their labels, in the order of a hash of the id, for as
    long as they are within ``sample`` documents and ``sample_chars`` characters.

    Ids are picked before any text is read, so what is sent to the driver does
    not grow with the documents.
    """
    known = labels.where("toxic is not null and doc_id is not null").where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    place = (F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5).alias("place")
    share = min(1.0, sample / max(known.count(), 1))
    picked = F.broadcast(known.where(place <= share))               # about ``sample`` rows
    found = written(documents.where("text is not null").select("doc_id", "text").join(picked, "doc_id").select(place, "text", "toxic"), "labelled")
    last, chars = -1.0, 0
    for row in found.select("place", F.length("text").alias("size")).orderBy("place").limit(sample).collect():
        chars += row.size
        if chars > sample_chars:
            break
        last = row.place
    rows = found.where(F.col("place") <= last).orderBy("place", "text").collect()
    return [(r.text, int(r.toxic)) for r in rows]


def score_toxicity(
    documents: DataFrame, labels: DataFrame, sample: int = SAMPLE, threshold: float = THRESHOLD, sample_chars: int = SAMPLE_CHARS,
) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` (0 to 1, higher
    is more toxic) and ``predicted`` (1 from ``threshold`` on).

    Learns from ``toxic`` of ``labels`` for documents that are not held out, long
    ones included, as :func:`labelled_sample` picks them.  Every text is scored
    whole; a NULL text is an empty one.  Only the text enters a score.  Without
    usable labels all scores are alike.
    """
    docs = documents.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out"))
    rows = labelled_sample(documents, labels, sample, sample_chars)
    net = train([text for text, _ in rows], [toxic for _, toxic in rows])
    broadcast = documents.sparkSession.sparkContext.broadcast(net)
    shared = _Shared(broadcast, int(np.random.default_rng().integers(1 << 62)))
    return docs.mapInArrow(_score(shared), "doc_id long, held_out boolean, score double").select(
        "*", (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is."""
    return score_toxicity(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
