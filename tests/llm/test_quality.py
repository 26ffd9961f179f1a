import random
import re
from collections import Counter

from thermocline.llm.quality import clean, judge

SPACE = re.compile("[\x20\x09-\x0d]+")


def plain_figures(text):
    text = text or ""
    words = [w for w in SPACE.split(text) if w]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    count = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if SPACE.sub("", x)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))


def made_up_documents():
    prose = lambda i, n=40: " ".join("w" + chr(97 + i % 26) * (i // 26 + 1) + "x" + chr(97 + k % 26) * (k // 26 + 1) for k in range(n))
    menu = "Home | About | Contact page 12"
    rows = [(i, f"{prose(i)}\n{menu}", "shop") for i in range(30)]              # boilerplate around real text
    rows += [(100 + i, f"{menu}\nfew own words {i} here\n{menu}\n{menu}", "shop") for i in range(3)]
    rows += [(200 + i, f"{prose(70)}\n{prose(80)}\nlast word {i}", "news") for i in range(40)]  # near copies
    rows += [(300, None, "shop"), (301, "", None), (302, " \n\t\n", "shop"), (303, "é " * 30 + "## <b>", None)]
    rows += [(304, "one two three four five six " * 3 + prose(9, 50), "x"), (304, prose(11), "x"), (304, prose(11), "x"), (None, prose(12), None)]
    return rows


SCHEMA = "doc_id long, text string, source string"


def test_figures_and_verdicts(spark):
    rows = made_up_documents()
    df = spark.createDataFrame([(*r, "z") for r in rows], SCHEMA + ", host string")
    got = judge(df).collect()
    assert Counter((r.doc_id, *r[1:6]) for r in got) == Counter((i, *plain_figures(t)) for i, t, _ in rows)
    kept = {r.doc_id for r in got if r.kept}
    assert kept == {*range(30), *range(200, 240), 304, None}
    assert all(r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) for r in got)


def test_clean_cuts_boilerplate_lines_only(spark):
    got = {r.doc_id: r.text for r in clean(spark.createDataFrame(made_up_documents(), SCHEMA)).collect()}
    texts = {i: t for i, t, _ in made_up_documents()}
    assert got[3] == texts[3].split("\n")[0]
    assert got[210] == texts[210]
    assert 100 not in got and 300 not in got


def plain_boilerplate(rows, limit):
    """Lines, as compared, in more than ``limit`` different texts of a host."""
    even = lambda line: SPACE.sub(" ", re.sub("[0-9]+", "0", line.lower())).strip(" ")
    texts = {(host, text) for _, text, host in rows}
    count = Counter((host, line) for host, text in texts for line in {even(x) for x in text.split("\n") if SPACE.sub("", x)})
    return {key for key, n in count.items() if n > limit}


def test_boilerplate_does_not_depend_on_how_often_pages_are_stored(spark):
    rng = random.Random(7)
    menus = [f"Menu {i} of\tthe  SHOP" for i in range(6)] + ["Imprint", "Terms of use apply"]
    words = lambda: " ".join(rng.choices(["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)], k=30))
    pages = [(i, "\n".join([words(), *rng.sample(menus, rng.randrange(4)), words()]), rng.choice("xy")) for i in range(50)]
    common = plain_boilerplate(pages, 10)
    assert common
    expected = {
        i: "\n".join(x for x in text.split("\n") if not plain_boilerplate([(0, x, host)], 0) & common) for i, text, host in pages}
    for times in (1, 2, 15):
        stored = [(i + 1000 * k, text, host) for i, text, host in pages for k in range(times)]
        got = clean(spark.createDataFrame(stored, SCHEMA)).collect()
        assert {(r.doc_id, r.text) for r in got} == {(i + 1000 * k, text) for i, text in expected.items() for k in range(times)}


def test_empty_table(spark):
    assert judge(spark.createDataFrame([], SCHEMA)).count() == 0
