import random
from itertools import combinations

import pytest
import xxhash

from thermocline.llm.graph import components
from thermocline.llm.simhash import near_duplicates, near_links


def plain_fingerprint(text, shingle=4):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    parts = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(items, near):
    """Smallest item reachable from each, by repeated passes over all pairs."""
    low = {i: i for i in items}
    pairs = [(a, b) for a, b in combinations(items, 2) if near(a, b)]
    for _ in items:
        for a, b in pairs:
            low[a] = low[b] = min(low[a], low[b])
    return low


def test_groups_equal_comparing_all_pairs(spark):
    r = random.Random(4)
    words = ["été", "Über", "a", "the", "x y", *("w%d" % i for i in range(300))]
    texts = [None, "", " \n", "One", "one", "ONE two", "É", "é"]
    for _ in range(25):
        base = r.choices(words, k=r.choice([3, 4, 5, 40, 200]))
        texts.append(" ".join(base))
        for _ in range(3):
            near = list(base)
            near[r.randrange(len(near))] = r.choice(words)
            texts.append("\t".join(near))
    rows = [(i + 5, t, 1) for i, t in enumerate(texts)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, print int")).collect()
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    low = groups(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{prints[i]:016x}", low[i]) for i in prints}


@pytest.mark.parametrize("piece", [1000, 7])
def test_links_connect_what_is_near_in_large_buckets(spark, piece):
    r = random.Random(8)
    centres = [r.getrandbits(64) for _ in range(6)]
    prints = {c ^ sum(1 << b for b in r.sample(range(64), r.randrange(6))) for c in centres for _ in range(40)}
    prints = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = near_links(spark.createDataFrame([(p,) for p in prints], "print long"), 4, piece)
    got = {r.node: r.component for r in components(links).collect()}
    low = groups(prints, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 4)
    assert {p: got.get(p, p) for p in prints} == low


def test_long_chain_star_and_empty_graph(spark):
    edges = [(i, i + 1) for i in range(100)] + [(1000, 1000 + i) for i in range(1, 50)] + [(7, 7), (3, 2), (3, 2)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(101), 0), **dict.fromkeys(range(1000, 1050), 1000)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_repeated_rows_missing_ids_and_empty_table(spark):
    schema = "doc_id long, text string"
    got = near_duplicates(spark.createDataFrame([(4, "a b"), (4, "a b"), (None, "a b"), (None, "c")], schema)).collect()
    assert sorted(str((r.doc_id, r.component_id)) for r in got) == ["(4, 4)", "(4, 4)", "(None, 4)", "(None, None)"]
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
