"""Every stage of the pipeline on odd rows, and the whole run."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, source string, text string, n_chars long, row int, _row int, cut int, _cut int, first int, starts int, _starts int, ids int"


def prose(seed: int, words: int = 60) -> str:
    """Made-up words, different for every seed."""
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghijklmnoprstuvwz", k=r.randrange(3, 9))) for _ in range(words))


def documents(spark, texts):
    rows = [(i, "host", t, len(t or ""), *[7] * 8) for i, t in texts]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Document 1 has a copy and a near copy, 4 a benchmark passage; 5 and 6 share a passage."""
    path, shared = str(tmp_path_factory.mktemp("corpus")), prose(100, 50)
    texts = [
        (1, prose(1, 400)), (1, prose(1, 400)), (2, prose(1, 400)), (3, prose(1, 400) + " end"), (4, prose(4) + " " + prose(200, 12) + " " + prose(5)),
        (5, prose(6) + " " + shared + " " + prose(7)), (6, prose(8) + " " + shared + " " + prose(9)), (7, None), (8, ""), (9, "too short"), (None, prose(10)),
    ]
    documents(spark, texts).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("b1", prose(200, 12)), ("b2", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


KEPT = {
    "quality rules": [None, 1, 1, 2, 3, 4, 5, 6],
    "near duplicates": [None, 1, 4, 5, 6, 7, 9],
    "repeated passages": [None, 1, 1, 2, 3, 4, 5, 6, 7, 8, 9],
    "decontamination": [None, 1, 1, 2, 3, 5, 6, 7, 8, 9],
    "tokens": [None, 1, 1, 2, 3, 4, 5, 6, 7, 8, 9],
}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage(spark, folder, name, stage):
    given = spark.read.parquet(f"{folder}/documents.parquet")
    got = stage(spark, given, folder)
    rows = got.collect()
    ids = sorted((r.doc_id for r in rows), key=lambda i: (i is not None, i))
    assert ids == KEPT[name]
    empty = stage(spark, given.limit(0), folder)
    assert empty.count() == 0
    if name != "tokens":
        assert got.columns == empty.columns == given.columns
        assert all(r.n_chars == len(r.text or "") and r["_row"] == r["cut"] == 7 for r in rows)
    if name == "repeated passages":
        left = {r.doc_id: r.text for r in rows}
        assert prose(100, 50)[5:-5] not in left[5] + left[6] and left[5].startswith(prose(6)) and left[4] == prose(4) + " " + prose(200, 12) + " " + prose(5)


def test_whole_run(spark, folder):
    got = corpus_pipeline.run(spark, folder)
    assert sorted(r.doc_id or 0 for r in got.collect()) == [0, 1, 5, 6]
