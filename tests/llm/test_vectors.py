"""Clusters and codes of vectors against plain versions in Python's integers."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest

from thermocline.llm.centroids import Tournament, cluster, vector_clusters
from thermocline.llm.codebooks import compress, dictionary, nearest, restore, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, packed string, sums int, group int"


def rows_of(size, count=90, seed=3):
    """Made-up vectors: ties, copies, and broken ones."""
    rng = random.Random(seed)
    own = [[rng.choice([-0.5, -0.25, 0.125, 0.3, 0.30001]) for _ in range(size)] for _ in range(count)]
    rows = [(i, v, i % 3 or None) for i, v in enumerate(own)]
    rows += [(500 + i, own[7], 1) for i in range(40)] + [rows[3], rows[3]]
    broken = [None, [], own[0][:-1], own[0] + [0.0], [None] + own[0][1:], [math.nan] + own[0][1:], own[0][1:] + [math.inf]]
    return rows + [(900 + i, v, 2) for i, v in enumerate(broken)] + [(None, own[1], None)]


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", 0, 0) for r in rows], SCHEMA).repartition(3)


def whole(rows, size):
    usable = lambda v: v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)
    return [(i, [math.floor(1024 * float(np.float32(x))) for x in v], label) for i, v, label in rows if usable(v)]


def away(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def closest(v, centres):
    return min((away(v, c), n) for n, c in enumerate(centres))


def moved(vectors, centres):
    groups = {}
    for v in vectors:
        groups.setdefault(closest(v, centres)[1], []).append(v)
    return [[sum(x) // len(groups[n]) for x in zip(*groups[n])] if n in groups else c for n, c in enumerate(centres)]


def digest(numbers):
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


def test_clusters_equal_plain_version(spark):
    rows = rows_of(8)
    kept = whole(rows, 8)
    order = lambda r: (r[0] is None, hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())
    centres = [v for _, v, _ in sorted(kept, key=order)[:5]]
    for _ in range(4):
        centres = moved([v for _, v, _ in kept], centres)
    found = [(i, *closest(v, centres)) for i, v, _ in kept]
    inertia = Counter()
    for _, distance, number in found:
        inertia[number] += distance
    expected = Counter((i, n, d, inertia[n], sum(inertia.values()), digest(centres[n])) for i, d, n in found)
    got = cluster(frame(spark, rows), clusters=5, rounds=4, components=8).drop("centroid").collect()
    assert Counter(map(tuple, got)) == expected


def test_tournament_finds_the_nearest_of_all():
    rng = np.random.default_rng(2)
    for spread in (2, 1000, 1 << 27):
        centroids, vectors = rng.integers(-spread, spread, (9, 4)), rng.integers(-spread, spread, (200, 4))
        centroids[5] = centroids[2]
        best, distance = Tournament(centroids).nearest(vectors)
        assert [*zip(distance.tolist(), best.tolist())] == [closest(v, centroids.tolist()) for v in vectors.tolist()]


def test_codes_equal_plain_version(spark):
    rows = rows_of(8)
    kept = whole(rows, 8)
    first = sorted(kept, key=lambda r: (r[0] is None, r[0]))[:6]
    books = [[v[p : p + 4] for _, v, _ in first] for p in (0, 4)]
    for _ in range(3):
        books = [moved([v[p : p + 4] for _, v, _ in kept], book) for p, book in zip((0, 4), books)]
    codes, found = compress(frame(spark, rows), parts=2, entries=6, rounds=3, components=8)
    assert found.tolist() == books
    expected = Counter()
    for i, v, label in kept:
        best = [closest(v[p : p + 4], book) for p, book in zip((0, 4), books)]
        expected[i, label, bytes(n for _, n in best), sum(d for d, _ in best)] += 1
    assert Counter((r.vec_id, r.label, bytes(r.code), r.error) for r in codes.collect()) == expected
    back = {r.vec_id: r.restored for r in restore(codes, found).collect()}
    assert all(back[i] == books[0][c[0]] + books[1][c[1]] for i, _, c, _ in expected)


def test_dictionary_distances_are_exact():
    rng = np.random.default_rng(4)
    for spread in (3, 2000, 1 << 27):
        parts, entries = rng.integers(-spread, spread, (700, 3)).astype(np.int32), rng.integers(-spread, spread, (20, 3))
        values, codes = dictionary(parts[:, 0])
        assert values.tolist() == sorted(set(parts[:, 0].tolist())) and (values[codes] == parts[:, 0]).all()
        best, distance = nearest(parts, entries)
        assert [*zip(distance.tolist(), best.tolist())] == [closest(v, entries.tolist()) for v in parts.tolist()]


def test_few_or_no_vectors(spark):
    few = frame(spark, [(1, [0.5] * 4, 1), (2, [-0.5] * 4, None)])
    assert {r.distance for r in cluster(few, components=4).collect()} == {0}
    assert {r.error for r in compress(few, components=4)[0].collect()} == {0}
    for rows in ([], [(1, None, 1)]):
        assert cluster(frame(spark, rows), components=4).count() == 0
        assert compress(frame(spark, rows), components=4)[0].count() == 0


def test_components_too_large_for_exact_distances_are_refused(spark):
    with pytest.raises(Exception, match="not supported"):
        cluster(frame(spark, [(1, [1e30] * 4, 1)]), components=4)


def test_jobs_over_stored_embeddings(spark, data_root):
    tables = f"{data_root}/odd"
    kept = whole([(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect()], 64)
    clusters, codes = vector_clusters(spark, tables).collect(), vector_codes(spark, tables).collect()
    assert Counter(r.vec_id for r in clusters) == Counter(r.vec_id for r in codes) == Counter(i for i, _, _ in kept)
    assert len({r.inertia for r in clusters}) == 1 and clusters[0].inertia == sum(r.distance for r in clusters)
    label, errors = {i: label for i, _, label in kept}, Counter()
    for r in codes:
        errors[label[r.vec_id]] += r.error
    assert all(r.label_error == errors[label[r.vec_id]] for r in codes)
