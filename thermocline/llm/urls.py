"""Allow or block addresses by a list of rules, kept as a sorted array of
64-bit digests that all Python workers of a machine map into memory."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import table

RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]
#: Words that block a host without a rule, if one of its names has them between dots or hyphens.
BLOCKED_WORDS = ["ads", "adult", "bet", "bets", "betting", "casino", "escort", "gambling", "pills", "poker", "porn", "sex", "spam", "xxx"]

ALLOW, BLOCK = 0, 1
#: Stands before blocked words in the array; no host or path has it.
_WORD_MARK = b"?"


class DigestArray:
    """Strings with a small number each, found by digest.

    The file holds the count, the sorted digests, the numbers, where each
    string ends, and the strings.
    """

    def __init__(self, path: str):
        size = int(np.fromfile(path, "<u8", 1)[0])
        data = np.memmap(path, np.uint8, "r")
        at = 8
        self.digests = data[at : at + 8 * size].view("<u8")
        self.values = data[at + 8 * size : at + 9 * size]
        ends = at + 9 * size
        self.ends = np.frombuffer(data, "<u8", size + 1, ends)
        self.strings = data[ends + 8 * (size + 1) :]

    @staticmethod
    def write(path: str, entries: dict[str, int]) -> None:
        raw = [(xxhash.xxh64_intdigest(s.encode()), s.encode(), v) for s, v in entries.items()]
        raw.sort()
        with open(path, "wb") as f:
            f.write(np.array([len(raw)], "<u8").tobytes())
            f.write(np.array([d for d, _, _ in raw], "<u8").tobytes())
            f.write(np.array([v for _, _, v in raw], np.uint8).tobytes())
            f.write(np.cumsum([0, *(len(s) for _, s, _ in raw)]).astype("<u8").tobytes())
            f.writelines(s for _, s, _ in raw)

    def find(self, strings: list[bytes]) -> np.ndarray:
        """The number of each string, or -1.  Equal digests are told apart by
        the stored strings."""
        out = np.full(len(strings), -1, np.int16)
        if not len(self.digests) or not strings:
            return out
        wanted = np.fromiter(map(xxhash.xxh64_intdigest, strings), np.uint64, len(strings))
        at = np.searchsorted(self.digests, wanted)
        same = np.flatnonzero(self.digests[np.minimum(at, len(self.digests) - 1)] == wanted)
        for i in same.tolist():
            k = int(at[i])
            while k < len(self.digests) and self.digests[k] == wanted[i]:
                if self.strings[int(self.ends[k]) : int(self.ends[k + 1])].tobytes() == strings[i]:
                    out[i] = self.values[k]
                    break
                k += 1
        return out


def split_url(url: str | None) -> tuple[str, str]:
    """Host, A-Z lowered, and path; both empty without ``://``."""
    rest = (url or "").partition("://")[2]
    cut = lambda text, marks: min((i for m in marks if (i := text.find(m)) >= 0), default=len(text))
    end = cut(rest, "/?#")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    return host, rest[end : end + cut(rest[end:], "?#")]


def listed_rules(rules: DataFrame, most: int = 5_000_000) -> list[tuple[str, str]]:
    """Rules from a table with the columns ``verdict`` (allow or block) and ``rule``.

    Every machine gets the whole list, so more than ``most`` rules are refused.
    Rows with a NULL are left out; a rule with both verdicts blocks.
    """
    once = rules.dropna(subset=["verdict", "rule"]).groupBy("rule").agg(F.max("verdict").alias("verdict"))
    found = [(r["verdict"], r["rule"]) for r in once.limit(most + 1).toLocalIterator()]
    if len(found) > most:
        raise ValueError(f"more than {most} rules")
    return found


def _judge(name: str, lengths: list[int], most_labels: int, default: int):
    verdicts = np.array(["allow", "block"], object)

    def run(batches):
        rules = DigestArray(SparkFiles.get(name))
        for batch in batches:
            parts = [split_url(u) for u in batch["url"].to_pylist()]
            tries, owner, is_rule = [], [], []
            for i, (host, path) in enumerate(parts):
                labels = host.rsplit(".", most_labels)[-most_labels:]
                own = [".".join(labels[k:]) + path[:n] for k in range(len(labels)) for n in lengths if n <= len(path)]
                words = set(host.replace("-", ".").split("."))
                tries += [s.encode() for s in own] + [_WORD_MARK + w.encode() for w in words]
                owner += [i] * (len(own) + len(words))
                is_rule += [True] * len(own) + [False] * len(words)
            found = rules.find(tries)
            rule, verdict = [None] * len(parts), np.full(len(parts), default)
            for k in np.flatnonzero(found >= 0).tolist():
                i = owner[k]
                if is_rule[k] and len(tries[k]) > len(rule[i] or b""):
                    rule[i], verdict[i] = tries[k], found[k]
                elif not is_rule[k] and rule[i] is None:
                    verdict[i] = found[k]
            yield pa.RecordBatch.from_arrays([
                batch["page_id"], pa.array([h for h, _ in parts]), pa.array([p for _, p in parts]),
                pa.array([r and r.decode() for r in rule], pa.string()), pa.array(verdicts[verdict], pa.string()),
            ], ["page_id", "host", "path", "rule", "verdict"])

    return run


def judge_urls(
    pages: DataFrame, rules: Iterable[tuple[str, str]] = RULES, blocked_words: Iterable[str] = BLOCKED_WORDS, default: str = "allow",
) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    A rule ``host/path`` holds for its host and all subdomains where the url's
    path starts with the rule's; the longest counts, and its verdict stands.  A
    rule without a slash holds for the whole host.  Hosts in rules are lower case.
    Without a rule, ``rule`` is NULL, a blocked word in the host blocks and
    ``default`` holds otherwise.  A NULL url has an empty host and path.
    """
    codes = {"allow": ALLOW, "block": BLOCK}
    entries = {rule: codes[verdict] for verdict, rule in rules}
    lengths = sorted({len(rule) - len(rule.partition("/")[0]) for rule in entries})
    most_labels = max((rule.partition("/")[0].count(".") + 1 for rule in entries), default=1)
    entries |= {_WORD_MARK.decode() + word: BLOCK for word in blocked_words}
    # Spark hands the file to every executor; the driver's copy must last as long as the session.
    path = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="url-rules-")), "")
    path = f"{path}rules-{os.path.basename(path[:-1])}"
    DigestArray.write(path, entries)
    pages.sparkSession.sparkContext.addFile(path)
    return pages.select("page_id", "url").mapInArrow(
        _judge(os.path.basename(path), lengths, most_labels, codes[default]), "page_id long, host string, path string, rule string, verdict string")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule."""
    return judge_urls(table(spark, tables_dir, "pages"))
