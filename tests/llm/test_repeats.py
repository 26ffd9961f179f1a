import hashlib
import random
from collections import Counter

import pytest

from thermocline.llm.repeats import cut_repeats
from thermocline.llm.suffixes import common_prefixes, suffix_array


def brute_force(texts, width):
    """Cut by counting every string of ``width`` bytes."""
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i : i + width] for r in raw for i in range(len(r) - width + 1))
    out = []
    for r in raw:
        gone = [False] * len(r)
        for i in range(len(r) - width + 1):
            if seen[r[i : i + width]] > 1:
                gone[i : i + width] = [True] * width
        runs = sum(g and not p for g, p in zip(gone, [False, *gone]))
        out.append((len(r), sum(gone), runs, hashlib.sha256(bytes(b for b, g in zip(r, gone) if not g)).hexdigest()))
    return out


def made_up_texts(seed):
    r = random.Random(seed)
    letters = "abcdé "
    passages = ["".join(r.choices(letters, k=r.randrange(10, 90))) for _ in range(6)]
    texts = [None, "", "a" * 70, "ab" * 40, "short", "a" * 70]
    for _ in range(60):
        t = "".join(r.choices(letters, k=r.randrange(0, 60)))
        for _ in range(r.randrange(0, 4)):
            p = r.choice(passages)
            cut = r.randrange(len(p) // 2)
            t += p[cut : len(p) - r.randrange(5)] + "".join(r.choices(letters, k=r.randrange(0, 12)))
        texts.append(t)
    return [*texts, texts[10], texts[11], texts[11]]


@pytest.mark.parametrize(("seed", "class_limit"), [(1, 5000), (2, 5000), (3, 2)])
def test_equals_counting_every_string(spark, seed, class_limit):
    texts = made_up_texts(seed)
    rows = [(i, t, "other") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(3)
    got = {r.doc_id: tuple(r)[1:5] for r in cut_repeats(df, 20, class_limit).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts, 20)


def test_repeated_rows_null_ids_and_empty_table(spark):
    schema = "doc_id long, text string"
    text = "".join(random.Random(5).choices("abcdefgh", k=300))
    got = cut_repeats(spark.createDataFrame([(1, text), (1, text), (None, "x" * 10), (None, None)], schema)).collect()
    assert sorted((r.doc_id is None, r.n_bytes, r.n_removed) for r in got) == [
        (False, 300, 300), (False, 300, 300), (True, 0, 0), (True, 10, 0)]
    assert cut_repeats(spark.createDataFrame([], schema)).count() == 0


def test_suffix_array_by_sorting():
    r = random.Random(3)
    for size in range(60):
        text = [r.randrange(1 + size % 4) for _ in range(size)]
        order = suffix_array(text)
        assert order == sorted(range(size), key=lambda i: text[i:])
        for k, shared in enumerate(common_prefixes(text, order)[1:], 1):
            a, b = text[order[k - 1] :], text[order[k] :]
            assert a[:shared] == b[:shared] and a[shared : shared + 1] != b[shared : shared + 1]
