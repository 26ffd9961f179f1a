import random
import re

import pytest

from thermocline.llm.decontaminate import benchmark_hits

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(text, items):
    words, hit, found = words_of(text), set(), set()
    for item, other in items:
        w = words_of(other)
        for k in range(max(1, len(w) - 9)) if w else ():
            window = w[k : k + 10]
            for i in range(len(words) - len(window) + 1):
                if words[i : i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    found.add("" if item is None else str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [1 << 24, 200])
def test_equals_trying_every_window(spark, block_bytes):
    r = random.Random(2)
    vocabulary = ["the", "The", "of", "é", "Ü9", *("w%d" % i for i in range(12))]
    items = [(i, " ".join(r.choices(vocabulary, k=r.choice([1, 2, 5, 12, 30])))) for i in range(12)]
    items += [(None, "alone, item"), (50, None), (51, "..."), (10, "second text of ten"), (3, items[3][1])]
    texts = [None, "", "--", items[4][1]]
    for _ in range(40):
        parts = r.choices(vocabulary, k=30)
        w = r.choice([t for _, t in items if t]).split()
        at = r.randrange(30)
        parts[at:at] = w[: r.randrange(1, len(w) + 1)]
        texts.append(r.choice([" ", "-", ", "]).join(parts))
    texts.append(texts[-1])
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, hits string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in benchmark_hits(
        docs, spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes).collect()}
    assert got == {i: brute_force(t, items) for i, t in enumerate(texts)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert [tuple(r)[1:4] for r in benchmark_hits(docs, items.limit(0)).collect()] == [(2, 0, 0)]
    assert benchmark_hits(docs.limit(0), items).count() == 0


def test_a_task_needs_one_python_worker(spark):
    rows = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    found = benchmark_hits(rows, rows.withColumnRenamed("doc_id", "item_id"))
    assert found._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
