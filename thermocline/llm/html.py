"""The main text of web pages.

Gradient-boosted trees judge every block element by its text, links, names and
surroundings.  Decoding then labels the whole tree at once, so that nothing is
kept inside a part that is dropped.
"""

from __future__ import annotations

import random
import re
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .common import stream, table

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not part of the text, up to their end tag.  Without one,
#: the first kind, which holds no markup, reaches to the end of the page; the others are empty.
RAW = frozenset("script style title textarea iframe xmp".split())
EMBEDDED = frozenset("noscript template svg math object canvas".split())
CONTROLS = frozenset("button input select option".split())
#: A start tag ends an open element of these kinds, up to the enclosing one.
CLOSES = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
HOLDS = frozenset("html body div article section main aside ul ol dl table td th form blockquote".split())

# As browsers read them: a quote opens a value only right after "=", and an unclosed tag or
# comment reaches to the end.  A quote that nothing closes is an ordinary character.
_TAG = re.compile(r"""
    <!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?:[!?]|/[^a-zA-Z])[^>]*+(?:>|\Z) | </>
    | <(/?)([a-zA-Z][^\s/>]*+)
      ((?:[\s/]++ | [^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|(?!["'])[^\s>]*+))?+)*+)
      (?:>|\Z)""", re.S | re.X)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORD = re.compile("[a-z]+")


@lru_cache(maxsize=10_000)
def _tokens(tag: str, attributes: str) -> tuple[str, ...]:
    names = " ".join(re.sub(r"([a-z])([A-Z])", r"\1 \2", m) for m in _NAMES.findall(attributes)) if attributes else ""
    return ("<" + tag, *_WORD.findall(names.lower()))


class Page:
    """Block elements in page order (``parent``, ``tag``, ``tokens``), and
    ``runs`` of text between their borders as [element, text, link characters]."""

    def __init__(self, html: str):
        self.parent, self.tag, self.tokens, self.controls = [-1], ["#page"], [("#page",)], [0]
        self.runs: list[list] = []
        stack, links, at, fresh = [0], 0, 0, True
        opened: dict[str, list[int]] = {}  # where each kind of element is in the stack
        holders, endless = [0], set()

        def close(k: int) -> None:
            for node in reversed(stack[k:]):
                opened[self.tag[node]].pop()
            del stack[k:]
            while holders[-1] >= k:
                holders.pop()

        end = len(html)
        while at < end:
            m = _TAG.search(html, at)
            text = html[at : m.start() if m else end]
            if text:
                text = unescape(text) if "&" in text else text
                if fresh:
                    if text.strip():
                        self.runs.append([stack[-1], [text], len(text) * (links > 0)])
                        fresh = False
                else:
                    run = self.runs[-1]
                    run[1].append(text)
                    run[2] += len(text) * (links > 0)
            if not m:
                break
            at = m.end()
            tag = (m[2] or "").lower()
            if tag == "a":
                links = int(not m[1])
            elif tag == "br" and not fresh:
                self.runs[-1][1].append(" ")
            elif tag in CONTROLS:
                self.controls[stack[-1]] += 1
            if not tag or tag in INLINE or tag in VOID and tag != "hr":
                continue
            if tag in RAW or tag in EMBEDDED:
                if not m[1] and tag not in endless and not (tag in ("svg", "math") and m[3].endswith("/")):
                    last = re.compile(rf"</{tag}(?![^\s/>])[^>]*+(?:>|\Z)", re.I).search(html, at)
                    if last:
                        at = last.end()
                    elif tag in RAW:
                        break
                    else:
                        endless.add(tag)
                continue
            fresh, links = True, 0
            if m[1]:
                if opened.get(tag):
                    close(opened[tag][-1])
                continue
            closes = CLOSES.get(tag, "").split() or (["p"] if tag != "body" else [])
            nearest = max((opened[t][-1] for t in closes if opened.get(t)), default=0)
            if nearest and nearest >= holders[-1]:
                close(nearest)
            if tag == "hr":
                continue
            opened.setdefault(tag, []).append(len(stack))
            if tag in HOLDS:
                holders.append(len(stack))
            stack.append(len(self.parent))
            self.parent.append(stack[-2])
            self.tag.append(tag)
            self.tokens.append(_tokens(tag, m[3]))
            self.controls.append(0)

    def text(self, kept) -> str:
        blocks = (" ".join("".join(parts).split()) for node, parts, _ in self.runs if kept[node])
        return "\n".join(b for b in blocks if b)


def features(page: Page, telling: dict[str, float]) -> np.ndarray:
    """One row per element: names, own and subtree text, links, depth, siblings."""
    n = len(page.parent)
    own, all_, link, stops, parts, under, controls = (np.zeros(n) for _ in range(7))
    for node, text, linked in page.runs:
        text = "".join(text)
        own[node] += len(text)
        link[node] += linked
        stops[node] += text.count(".") + text.count(",")
        parts[node] += 1
    all_ += own
    controls += page.controls
    depth, place, children, same = np.zeros(n), np.zeros(n), np.zeros(n), np.zeros(n)
    name, above, tags = np.zeros((n, 2)), np.zeros((n, 2)), {}
    for i in range(n):
        values = [telling.get(t, 0.0) for t in page.tokens[i]]
        name[i] = min(values), max(values)
        if i:
            p = page.parent[i]
            depth[i], place[i] = depth[p] + 1, children[p]
            children[p] += 1
            tags[p, page.tag[i]] = tags.get((p, page.tag[i]), 0) + 1
            above[i] = min(above[p, 0], name[p, 0]), max(above[p, 1], name[p, 1])
    for i in range(n - 1, 0, -1):
        p = page.parent[i]
        for x in (all_, link, stops, parts, controls):
            x[p] += x[i]
        under[p] += under[i] + 1
        same[i] = tags[p, page.tag[i]]
    up = np.maximum(page.parent, 0)
    total = max(all_[0], 1)
    return np.c_[
        name, above, np.log1p(own), np.log1p(all_), all_ / total, link / np.maximum(all_, 1), stops / np.maximum(all_, 1),
        all_ / (under + 1), all_ / np.maximum(parts, 1), depth, place, children[up], same / np.maximum(children[up], 1),
        all_ / np.maximum(all_[up], 1), link[up] / np.maximum(all_[up], 1), controls, under,
    ]


class BoostedTrees:
    """Logistic gradient boosting over binned features, trees of equal depth."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 32):
        self.depth, self.trees = depth, []
        edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
        binned = np.stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T)], 1)
        total = np.zeros(len(y))
        for _ in range(trees):
            p = 1 / (1 + np.exp(-total))
            slope, bend = p - y, p * (1 - p)
            leaf = np.zeros(len(y), np.int64)
            splits = []
            for level in range(depth):
                count = 1 << level
                gain = np.full((count, x.shape[1], bins), -np.inf)
                for f, e in enumerate(edges):
                    g, h = (np.bincount(leaf * bins + binned[:, f], w, count * bins).reshape(count, bins).cumsum(1) for w in (slope, bend))
                    value = g**2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1)
                    gain[:, f, : len(e)] = value[:, : len(e)]
                best = gain.reshape(count, -1).argmax(1)
                feature, cut = best // bins, best % bins
                splits.append((feature, np.array([edges[f][c] if len(edges[f]) else np.inf for f, c in zip(feature, cut)])))
                leaf = 2 * leaf + (x[np.arange(len(y)), feature[leaf]] > splits[-1][1][leaf])
            g, h = (np.bincount(leaf, w, 1 << depth) for w in (slope, bend))
            leaves = -rate * g / (h + 1)
            self.trees.append((splits, leaves))
            total += leaves[leaf]

    def logit(self, x: np.ndarray) -> np.ndarray:
        rows, total = np.arange(len(x)), np.zeros(len(x))
        for splits, leaves in self.trees:
            leaf = np.zeros(len(x), np.int64)
            for feature, cut in splits:
                leaf = 2 * leaf + (x[rows, feature[leaf]] > cut[leaf])
            total += leaves[leaf]
        return total


def decode(parent: list[int], logit: np.ndarray) -> list[bool]:
    """The likeliest consistent choice: a kept element has kept or dropped
    ones inside, a dropped one only dropped ones, and one that merely holds
    others, at the odds of a coin toss, is neither and lies in no kept one."""
    n = len(parent)
    keep, drop = -np.logaddexp(0, -logit), -np.logaddexp(0, logit)
    hold = np.full(n, np.log(0.5))
    for i in range(n - 1, 0, -1):
        p = parent[i]
        keep[p] += max(keep[i], drop[i])
        drop[p] += drop[i]
        hold[p] += max(keep[i], drop[i], hold[i])
    state = [""] * n
    for i in range(n):
        above = state[parent[i]] if i else "hold"
        options = {"drop": drop[i]} if above == "drop" else {"keep": keep[i], "drop": drop[i]}
        if above == "hold":
            options["hold"] = hold[i]
        state[i] = max(options, key=options.get)
    return [s == "keep" for s in state]


# Training pages are laid out at random from these parts, so every element's label is known.
#: Elements and names of main text.
MAIN = (["article", "main", "div", "section", "div"], ["", "", "article", "post", "content", "entry-content", "main", "story body", "text", "page-content"])
#: Elements, names and make of everything else.
OTHER = [
    (["nav", "div", "ul"], ["", "nav", "menu", "navbar", "navigation", "breadcrumb", "pagination"], "links"),
    (["header", "div"], ["", "header", "masthead", "site-header", "banner", "top"], "short"),
    (["footer", "div"], ["", "footer", "site-footer", "copyright", "bottom"], "short"),
    (["aside", "div", "section"], ["sidebar", "side", "widget", "related", "recommended", "trending"], "links"),
    (["div", "aside", "section", "p"], ["ad", "ads", "advert", "advertisement", "sponsor", "promo", "banner-ad"], "prose"),
    (["div", "section"], ["cookie", "notice", "alert", "consent", "gdpr", "popup", "modal", "warning"], "short"),
    (["form", "div"], ["", "form", "login", "search", "newsletter", "subscribe", "signup"], "form"),
    (["div", "section", "ol"], ["comments", "comment-list", "discussion", "replies", "disqus", "respond"], "comments"),
    (["div", "ul"], ["share", "social", "tags", "meta", "tools"], "links"),
]


def training_page(r: random.Random) -> tuple[str, str]:
    """A page and its main text."""
    main: list[str] = []
    word = lambda: "".join(r.choices("etaoinshrdlu", k=r.randrange(1, 9)))
    prose = lambda low, high: " ".join(word() + r.choice(["", "", "", "", ",", "."]) for _ in range(r.randrange(low, high))) + "."

    def element(tags, names, inside):
        tag, name = r.choice(tags), r.choice(names)
        if not name and tag in ("div", "ul", "p", "section"):
            name = r.choice(["", "", "row", "box", "block"])
        return f'<{tag}{f" {r.choice(["class", "id"])}={chr(34)}{name}{chr(34)}" if name else ""}>{inside}</{tag}>'

    def other(kinds=OTHER):
        tags, names, make = r.choice(kinds)
        links = "".join(f'<li><a href="/x">{prose(1, 5)}</a></li>' for _ in range(r.randrange(2, 9)))
        inside = {
            "links": lambda: links if "ul" in tags and r.random() < 0.3 else f"<ul>{links}</ul>",
            "short": lambda: prose(2, 25) if r.random() < 0.6 else f"<p>{prose(2, 25)}</p>",
            "prose": lambda: prose(3, 40),
            "form": lambda: f"<label>{prose(1, 4)}</label><input><button>{word()}</button>",
            "comments": lambda: "".join(f'<div class="{r.choice(["comment", "reply", ""])}"><p>{prose(5, 60)}</p></div>' for _ in range(r.randrange(1, 6))),
        }[make]()
        return element(tags, names, inside)

    def block():
        if r.random() < 0.2:
            items = [(prose(1, 6), r.choice(["", " " + prose(2, 20)])) for _ in range(r.randrange(2, 9))]
            main.extend(a + b for a, b in items)
            tag = r.choice(["ul", "ul", "ol"])
            return f"<{tag}>" + "".join(f'<li><a href="/x">{a}</a>{b}</li>' for a, b in items) + f"</{tag}>"
        text = prose(1, 90)
        main.append(text)
        return r.choice(["<p>{}</p>"] * 6 + ["<h2>{}</h2>", "<blockquote>{}</blockquote>", "<ul><li>{}</li></ul>", "<p><b>{}</b>", "<div>{}</div>", "<pre>{}</pre>"]).format(text)

    def body():
        title = prose(2, 9)
        main.append(title)
        parts = [f"<h1>{title}</h1>"]
        for _ in range(r.choice([0, 1, 1, 2, 4, 8, 20])):
            parts.append(block())
            if r.random() < 0.05:
                parts.append(other(OTHER[4:7] + OTHER[8:]))
        return element(*MAIN, "".join(parts))

    if r.random() < 0.08:
        bare = "".join(block() for _ in range(r.choice([1, 1, 2, 5])))
        return r.choice(["{}", "<body>{}</body>", "<html><body><div>{}</div></body></html>"]).format(bare), "\n".join(main)
    before = "".join(other(OTHER[:7]) for _ in range(r.randrange(4)))
    page = before + body() + "".join(other() for _ in range(r.randrange(4)))
    if r.random() < 0.4:
        page = element(["div"], ["wrapper", "container", "page", "site"], page)
    return f"<html><head><title>{word()}</title></head><body>{page}</body></html>", "\n".join(main)


class Extractor:
    def __init__(self, pages: int = 1500, seed: int = 3):
        r = random.Random(seed)
        parsed, labels = [], []
        for _ in range(pages):
            html, main = training_page(r)
            page, wanted = Page(html), set(main.split("\n"))
            good, bad = np.zeros(len(page.parent)), np.zeros(len(page.parent))
            for node, text, _ in page.runs:
                (good if "".join(text) in wanted else bad)[node] += 1
            for i in range(len(good) - 1, 0, -1):
                good[page.parent[i]] += good[i]
                bad[page.parent[i]] += bad[i]
            parsed.append(page)
            labels.append(np.where(good * bad > 2 * good, -1, np.where(good > 0, 1, np.where(bad > 0, 0, -1))))
        seen: dict[str, list[float]] = {}
        for page, label in zip(parsed, labels):
            for tokens, y in zip(page.tokens, label):
                for t in tokens if y >= 0 else ():
                    seen.setdefault(t, [1.0, 1.0])[y] += 1
        # What surrounds the whole page says nothing about its parts.
        self.telling = {t: float(np.log(b / a)) for t, (a, b) in seen.items() if t not in ("#page", "<html", "<body")}
        x, y = np.concatenate([features(p, self.telling) for p in parsed]), np.concatenate(labels)
        self.trees = BoostedTrees(x[y >= 0], y[y >= 0])

    def extract(self, pages: list[str | None]) -> list[str]:
        parsed = [Page(h or "") for h in pages]
        if not parsed:
            return []
        logit = self.trees.logit(np.concatenate([features(p, self.telling) for p in parsed]))
        out, at = [], 0
        for p in parsed:
            out.append(p.text(decode(p.parent, logit[at : at + len(p.parent)])))
            at += len(p.parent)
        return out


def extract_text(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    ``text`` is the main text of the whole ``html``: a line per block, white
    space evened out, character references decoded; empty if there is none or
    ``html`` is NULL.  Other columns are ignored.
    """
    shared = pages.sparkSession.sparkContext.broadcast(Extractor())

    def run(batches):
        for batch in stream(batches, 16 << 20):
            texts = shared.value.extract(batch["html"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(table(spark, tables_dir, "pages"))
