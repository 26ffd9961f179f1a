import random
import zlib
from collections import Counter, defaultdict
from math import isclose, log10

import pytest

from thermocline.llm.context_tree import DEPTH, _words, score_documents

SCHEMA = "doc_id long, text string, row int"


def sequential_cost(train, text):
    """Log10 probability by a tree that sees one bit after the other, with
    Krichevsky-Trofimov counts and block probabilities kept at every node."""
    nodes = defaultdict(lambda: [0, 0, 1.0, 1.0])       # zeros, ones, own and weighted probability

    def bit_chance(path, bit, learn):
        chance, after = None, None
        for name in reversed(path):                     # from the longest context to none
            node = nodes[name]
            own = node[2] * (node[bit] + 0.5) / (node[0] + node[1] + 1)
            if chance is None:
                weighted = own
            else:
                below = node[4] if len(node) > 4 else 1.0
                weighted = 0.5 * own + 0.5 * below * chance
                if learn:
                    node[4:] = [below * chance]
            chance = weighted / node[3]
            if learn:
                node[bit] += 1
                node[2], node[3] = own, weighted
        return chance

    def run(data, learn):
        data, total = b"\n" * DEPTH + data + b"\n", 0.0
        for i in range(DEPTH, len(data)):
            high = 1
            for k in range(7, -1, -1):
                bit = data[i] >> k & 1
                total += log10(bit_chance([(high, data[i - d : i]) for d in range(DEPTH + 1)], bit, learn))
                high = 2 * high + bit
        return total

    for t in train:
        run(t, True)
    return run(text, False)


@pytest.mark.parametrize("held_grams", [1 << 20, 4, 0])
def test_tree_equals_sequential_weighting(spark, held_grams):
    texts = ["abc abd", "Abc  abc", "b", None]
    train = [(i, t, 0) for i, t in enumerate(texts) if zlib.crc32(str(i).encode()) % 7 != 2]
    other = next(i for i in range(100, 200) if zlib.crc32(str(i).encode()) % 7 == 2)
    got = {r.doc_id: r for r in score_documents(spark.createDataFrame([*train, (other, "abd b", 0)], SCHEMA), held_grams).collect()}
    expected = sequential_cost([b" ".join(_words((t or "").encode())) for _, t, _ in train], b"abd b")
    assert got[other].held_out and isclose(got[other].score, expected, rel_tol=1e-5)


@pytest.mark.parametrize("held_words", [100_000, 3])
def test_word_scores_and_held_out_cost(spark, held_words):
    r = random.Random(6)
    syllables = ["an", "er", "tion", "th", "é", "ou"]
    texts = [None, "", "One"] + [" ".join("".join(r.choices(syllables, k=r.randrange(2, 7))) for _ in range(60)) for _ in range(80)]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(5, texts[5], 0), (None, "An er", 1)]
    got = score_documents(spark.createDataFrame(rows, SCHEMA), held_words=held_words).collect()
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    tokens = lambda t: [*_words((t or "").encode()), b""]
    count = Counter(w for i, t, _ in rows if not held(i) for w in tokens(t))
    whole = sum(count.values())
    by_id = {i: tokens(t) for i, t, _ in rows}
    assert len(got) == len(rows)
    for x in got:
        words = by_id[x.doc_id]
        assert (x.held_out, x.n_tokens, x.n_known, x.train_tokens) == (held(x.doc_id), len(words), sum(w in count for w in words), whole)
        assert isclose(x.base_score, sum(log10((count[w] + 1) / (whole + len(count) + 1)) for w in words), rel_tol=1e-9)
    unseen = [x for x in got if x.held_out and x.n_tokens > 50]
    assert unseen and all(x.bits_per_byte < 3 for x in unseen)


def test_cost_of_held_out_documents(spark, data_root):
    got = score_documents(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")).where("held_out and n_tokens > 50").collect()
    assert got and sum(r.bits_per_byte for r in got) < 2.5 * len(got)


def test_empty_table(spark):
    assert score_documents(spark.createDataFrame([], SCHEMA)).count() == 0
