"""Find passages of benchmark items in documents.

A set join with a prefix filter: an item's window occurs only where its rarest
word does, so documents are searched for those words alone and each find is
confirmed word by word.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import stream, table, written

WINDOW = 10
#: Text bytes of benchmark items that are searched for, and broadcast, at a time.
BLOCK_BYTES = 16 << 20

#: Every byte as words see it: ASCII letters lowered, digits and all beyond ASCII kept, the rest spaces.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
_HITS = "array<struct<first:int,last:int>>"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


def windows_of(words: list[bytes], size: int = WINDOW) -> list[tuple[bytes, ...]]:
    """All runs of ``size`` words, or all words if there are fewer."""
    return [tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []


def _blocks(benchmark: DataFrame, size: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    block, held = [], 0
    for item, text in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.coalesce("text", F.lit(""))).toLocalIterator():
        raw = text.encode()
        if block and held + len(raw) > size:
            yield block
            block, held = [], 0
        block.append((item, words_of(raw)))
        held += len(raw)
    if block:
        yield block


def _document_counts(documents: DataFrame, words: frozenset[bytes]) -> dict[bytes, int]:
    """In how many documents each of ``words`` occurs."""
    shared = documents.sparkSession.sparkContext.broadcast(words)

    def run(batches):
        seen: Counter[bytes] = Counter()
        for batch in stream(batches):
            for text in batch["text"].cast(pa.binary()).to_pylist():
                seen.update(shared.value.intersection(words_of(text or b"")))
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    rows = documents.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {bytes(r.word): r.n for r in rows}


def _index(items: list[tuple[str, list[bytes]]], counts: dict[bytes, int], size: int):
    """Windows by their rarest word, with its place in them, and their items."""
    owners = defaultdict(set)
    for item, words in items:
        for window in windows_of(words, size):
            owners[window].add(item)
    index = defaultdict(list)
    for window, ids in owners.items():
        place = min(range(len(window)), key=lambda k: (counts.get(window[k], 0), window[k], k))
        if all(w in counts for w in window):
            index[window[place]].append((place, list(window), sorted(ids)))
    return dict(index)


def _search(index: dict) -> callable:
    def run(batches):
        by_word = index.value
        rare = frozenset(by_word)
        for batch in stream(batches):
            out = []
            for text, hits, items in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["hits"].to_pylist(), batch["items"].to_pylist()):
                words = words_of(text or b"")
                hits, items = hits or [], set(items or ())
                found = rare.intersection(words)
                for at, word in enumerate(words) if found else ():
                    for place, window, ids in by_word[word] if word in found else ():
                        first = at - place
                        if first >= 0 and words[first : first + len(window)] == window:
                            hits.append({"first": first, "last": first + len(window)})
                            items.update(ids)
                out.append((len(words), hits, sorted(items)))
            n, hits, items = zip(*out)
            span = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text"], pa.array(n, pa.int64()), pa.array(hits, span), pa.array(items, pa.list_(pa.string()))],
                ["doc_id", "text", "n_words", "hits", "items"])

    return run


def _hit_words(hits: Column) -> Column:
    """Words inside any of the spans ``hits``, overlaps counted once."""
    def add(done: Column, span: Column) -> Column:
        fresh = F.greatest(F.lit(0), span["last"] - F.greatest(span["first"], done["stop"]))
        return F.struct((done["total"] + fresh).alias("total"), F.greatest(span["last"], done["stop"]).alias("stop"))

    start = F.struct(F.lit(0).alias("total"), F.lit(0).alias("stop"))
    return F.aggregate(F.sort_array(hits), start, add, lambda done: done["total"].cast("long"))


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside
    an item's window), ``n_items``, ``items_sha256``, ``contaminated`` and
    ``items``, the ids found, in order.

    A benchmark of any size is searched for in blocks of ``block_bytes``.
    NULL texts have no words and match nothing; items without an id go by the
    empty string; equal ids count once.  Other columns are ignored.
    """
    spark = documents.sparkSession
    state = documents.select("doc_id", "text")
    found = state.select("doc_id", "text", F.lit(None).cast(_HITS).alias("hits"), F.lit(None).cast("array<string>").alias("items"))
    schema = f"doc_id long, text string, n_words long, hits {_HITS}, items array<string>"
    searched = None
    for items in _blocks(benchmark, block_bytes):
        if searched is not None:
            found = written(searched, "hits").drop("n_words")
        counts = _document_counts(state, frozenset(w for _, words in items for w in words))
        searched = found.mapInArrow(_search(spark.sparkContext.broadcast(_index(items, counts, window))), schema)
    if searched is None:
        searched = found.mapInArrow(_search(spark.sparkContext.broadcast({})), schema)
    # Spark functions: another Python step would keep a second worker for every task.
    return searched.select(
        "doc_id", "n_words", _hit_words(F.col("hits")).alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"), "items")


def contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document holds of the benchmark."""
    return benchmark_hits(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")).drop("items")
