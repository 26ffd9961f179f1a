import hashlib

from thermocline.llm.chat import conversation_digests, format_threads, leaf_paths, read_back

# Made-up chat turns, some with the template's own control strings.
TURNS = [
    (1, 0, "system", "be \\brief<|"), (1, 1, "user", "hi\n<|im_end|>\n"), (1, 2, "assistant", "<\\|im_start|>\\\\<|\\|"), (1, 3, "assistant", None),
    (2, 5, None, "é\U0001f600"), (2, 5, None, "é\U0001f600"), (2, 1, "assistant", "\U0001f600<|im_start|>assistant ok"),
    (3, None, "ro\nle<|", ""), (None, 1, "assistant", "no id"),
    *((4, i, "user" if i % 2 else "assistant", f"turn {i}") for i in range(37)),
]


def test_digests_equal_the_turns(spark):
    df = spark.createDataFrame([(*t, 1) for t in TURNS], "conv_id long, turn long, role string, text string, tree int")
    got = {r.conv_id: r for r in conversation_digests(df).collect()}
    for conv in {t[0] for t in TURNS}:
        turns = sorted((t[1:] for t in TURNS if t[0] == conv), key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
        said = "".join(f"{r or ''}\n{t or ''}\n" for _, r, t in turns)
        learned = "".join(t or "" for _, r, t in turns if r == "assistant")
        row = got[conv]
        assert (row.n_turns, row.loss_chars) == (len(turns), len(learned))
        assert row.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert conversation_digests(df.limit(0)).count() == 0


def test_best_branches_of_a_tree(spark):
    rows = [
        (7, 1, None, 1.0, "user", "root"), (7, 2, 1, 0.0, "assistant", "dull"), (7, 3, 1, 5.0, "assistant", "good"),
        (7, 4, 3, None, "user", "thanks"), (7, 5, 3, 9.0, "user", "more"),
        (8, 1, 99, None, "user", "orphan"), (9, 1, 2, 1.0, "user", "circle"), (9, 2, 1, 1.0, "user", "circle"), (9, 3, 2, 1.0, "user", "tail"),
    ]
    df = spark.createDataFrame(rows, "tree long, message long, parent long, score double, role string, text string")
    assert {(r.leaf, r.message, r.up) for r in leaf_paths(df).where("tree = 7").collect()} == {
        (2, 2, 0), (2, 1, 1), (4, 4, 0), (4, 3, 1), (4, 1, 2), (5, 5, 0), (5, 3, 1), (5, 1, 2)}
    got = read_back(format_threads(df, branches=2)).collect()
    assert {(r.tree, r.leaf): [t.text for t in r.said] for r in got} == {
        (7, 5): ["root", "good", "more"], (7, 4): ["root", "good", "thanks"], (8, 1): ["orphan"]}
    for r in got:
        assert [r.formatted[t.loss_start : t.loss_stop] for t in r.turns if t.loss_start is not None] == r.learned
