"""Encode texts with a byte-level BPE vocabulary and decode them.

The pairs that can merge wait in one bucket per rank.  A bitmap of two levels
tells the first bucket in use, so the next merge is found in the same time however
long a word is.  A merge changes its neighbours' pairs; their old entries stay in
their buckets and are skipped when met.  Words repeat, so each is merged once per
worker, together with the other new ones of a batch, and then looked up.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from .common import stream, table

RANKS = "byte_bpe_50k.tiktoken"
#: Words that a worker remembers; as many that it met before are kept beside them.
REMEMBERED = 400_000

_BLOCK = 500_000    # words that are looked up together
_MERGED = 1 << 20   # bytes of new words that are merged together
_NONE = -1
#: Stands between words: no UTF-8 text holds this byte.
_BETWEEN = b"\xff"
_LATIN, _ALL = 0x100, 0x110000


@lru_cache(maxsize=2)
def split_pattern(characters: int) -> str:
    """Where texts are cut into words that merge on their own: an ending such as
    ``'s``, or letters, digits or other signs with a space before them, or white
    space without the space that a following word takes.

    For texts of the first so many ``characters``.  Unicode versions differ in
    what is a letter, so the character classes are those of the tiktoken library.
    """
    every = "".join(chr(c) for c in range(characters) if not 0xD800 <= c < 0xE000)
    single = {bytes([b]): b for b in range(256)}

    def members(kind: str) -> str:
        found = tiktoken.Encoding("class", pat_str=kind, mergeable_ranks=single, special_tokens={}).encode_ordinary(every)
        codes = [*map(ord, bytes(found).decode())]
        starts = [c for c, before in zip(codes, [_NONE, *codes]) if c != before + 1]
        ends = [c for c, after in zip(codes, [*codes[1:], _NONE]) if c + 1 != after]
        return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(starts, ends))

    letter, digit, space = members(r"\p{L}"), members(r"\p{N}"), members(r"\s")
    return (
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{digit}]+| ?[^{space}{letter}{digit}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+")


class RankQueue:
    """Positions that wait in one bucket per rank, by rank and then from left to right."""

    def __init__(self) -> None:
        self.buckets: dict[int, list[int]] = {}
        self.used: dict[int, int] = {}      # 256 ranks in each: the buckets that hold something
        self.groups = 0                     # the groups of 256 that hold something

    def put(self, rank: int, at: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket:
            heappush(bucket, at)
        else:
            self.open(rank, [at])

    def open(self, rank: int, ascending: list[int]) -> None:
        """Fill the empty bucket of ``rank``."""
        self.buckets[rank] = ascending
        group = rank >> 8
        self.used[group] = self.used.get(group, 0) | 1 << (rank & 255)
        self.groups |= 1 << group

    def first(self) -> int:
        """The least rank in use."""
        group = (self.groups & -self.groups).bit_length() - 1
        used = self.used[group]
        return group << 8 | (used & -used).bit_length() - 1

    def close(self, rank: int) -> None:
        """Note that the bucket of ``rank`` is empty."""
        group = rank >> 8
        self.used[group] ^= 1 << (rank & 255)
        if not self.used[group]:
            self.groups ^= 1 << group


class BytePairEncoder:
    """Encoder for the rank file ``ranks``: lines of a token in base64 and its id."""

    def __init__(self, ranks: bytes, latin: str, general: str):
        self.ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        if missing := [b for b in range(256) if bytes([b]) not in self.ids]:
            raise ValueError(f"the vocabulary has no token for the bytes {missing}")
        if any(_BETWEEN in token for token in self.ids if len(token) > 1):
            raise ValueError("the vocabulary has tokens that no UTF-8 text holds")
        self.tokens = {i: token for token, i in self.ids.items()}
        self.decimal = {i: str(i) for i in self.tokens}
        self.single = np.array([self.ids[bytes([b])] for b in range(256)], np.int32)
        self.pairs = np.full(1 << 16, _NONE, np.int32)
        for token, i in self.ids.items():
            if len(token) == 2:
                self.pairs[token[0] << 8 | token[1]] = i
        self.latin, self.general = re.compile(latin), re.compile(general)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Packed ids of each word: the pair of least rank first, the leftmost of equals."""
        text = _BETWEEN.join(words) + _BETWEEN
        size, rank_of, queue = len(text), self.ids.get, RankQueue()
        codes = np.frombuffer(text, np.uint8)
        ranks = np.append(self.pairs[codes[:-1].astype(np.uint16) << 8 | codes[1:]], np.int32(_NONE))
        order = np.argsort(ranks, kind="stable")[np.count_nonzero(ranks == _NONE) :]
        starts = np.flatnonzero(np.diff(ranks[order], prepend=_NONE))
        for rank, places in zip(ranks[order[starts]].tolist(), np.split(order, starts[1:])):
            queue.open(rank, places.tolist())
        waits = array("i", ranks.tobytes())                 # the rank under which the pair that starts here waits
        ids = array("i", self.single[codes].tobytes())      # of the token that starts here
        after, before = array("i", range(1, size + 1)), array("i", range(-1, size - 1))
        after.append(size)
        while queue.groups:
            rank = queue.first()
            bucket, lower = queue.buckets[rank], False
            while bucket and not lower:
                at = heappop(bucket)
                if waits[at] != rank:
                    continue
                gone = after[at]
                follow = after[gone]
                ids[at], ids[gone], waits[gone] = rank, _NONE, _NONE
                after[at], before[follow] = follow, at
                waits[at] = new = rank_of(text[at : after[follow]], _NONE)
                if new >= 0:
                    queue.put(new, at)
                    lower = new < rank
                lead = before[at]
                if lead >= 0:
                    waits[lead] = new = rank_of(text[lead:follow], _NONE)
                    if new >= 0:
                        queue.put(new, lead)
                        lower |= new < rank
            if not bucket:
                queue.close(rank)
        found = np.frombuffer(ids, np.int32)
        tokens = np.cumsum(found >= 0)
        ends = tokens[codes == _BETWEEN[0]].tolist()        # each counts the byte after its word
        packed = found[found >= 0].tobytes()
        return [packed[4 * start : 4 * end - 4] for start, end in zip([0, *ends], ends)]

    def learn(self, words: set[str]) -> None:
        """Remember the ids of new words."""
        parts, size = [], 0
        for word in words:
            encoded = word.encode()
            whole = self.ids.get(encoded)
            if whole is not None:
                self.known[word] = array("i", [whole]).tobytes()
                continue
            parts.append((word, encoded))
            size += len(encoded)
            if size > _MERGED:
                self._learn(parts)
                parts, size = [], 0
        if parts:
            self._learn(parts)

    def _learn(self, parts: list[tuple[str, bytes]]) -> None:
        words, encoded = zip(*parts)
        self.known.update(zip(words, self.merge(encoded)))

    def split(self, texts: list[str]) -> Iterator[list[tuple[int, list[str]]]]:
        """Blocks of words and the number of the text that they are from."""
        block, size = [], 0
        for number, text in enumerate(texts):
            try:
                text.encode("latin-1")
                found = self.latin.finditer(text) if len(text) > _BLOCK else self.latin.findall(text)
            except UnicodeEncodeError:
                found = self.general.finditer(text) if len(text) > _BLOCK else self.general.findall(text)
            while words := found if isinstance(found, list) else [m.group() for m in islice(found, _BLOCK)]:
                block.append((number, words))
                size += len(words)
                if size >= _BLOCK:
                    yield block
                    block, size = [], 0
                if words is found:
                    break
        yield block

    def encode(self, texts: list[str]) -> list[array]:
        """Ids of each text."""
        out = [array("I") for _ in texts]
        for block in self.split(texts):
            if len(self.known) > REMEMBERED:
                self.known, self.older = {}, self.known
            new = {w for _, words in block for w in words} - self.known.keys()
            again = new & self.older.keys()
            self.known.update((w, self.older[w]) for w in again)
            self.learn(new - again)
            for number, words in block:
                out[number].frombytes(b"".join(map(self.known.__getitem__, words)))
        return out

    def decode(self, ids: array) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def _encoder(ranks: bytes, latin: str, general: str) -> BytePairEncoder:
    return BytePairEncoder(ranks, latin, general)


def encode_texts(documents: DataFrame, ranks: str, digests_only: bool = False) -> DataFrame:
    """One row per document: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the
    decimal ids joined by spaces), ``decoded_sha256`` (of the bytes that the ids
    decode to) and, unless ``digests_only``, ``ids`` (little-endian unsigned
    32-bit integers) and ``decoded``.

    ``ranks`` is the path of a rank file that the driver can read.  Whole texts
    are encoded, control strings as ordinary text; NULL is an empty text and has
    no ids.  Repeated rows get equal results.  Other columns are ignored.
    """
    with open(ranks, "rb") as f:
        content = f.read()
    patterns = split_pattern(_LATIN), split_pattern(_ALL)

    def run(batches):
        encoder = _encoder(content, *patterns)
        for batch in stream(batches, 2 << 20):
            rows = []
            for ids in encoder.encode([t or "" for t in batch["text"].to_pylist()]):
                decoded = encoder.decode(ids)
                listed = " ".join(map(encoder.decimal.__getitem__, ids))
                rows.append((
                    len(ids), hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(decoded).hexdigest(),
                    *(() if digests_only else (ids.tobytes(), decoded))))
            columns = zip(*rows) if rows else [[]] * (len(names) - 1)
            types = [pa.int64(), pa.string(), pa.string(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns, types)], names)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids binary, decoded binary" * (not digests_only)
    names = [field.split()[0] for field in schema.split(", ")]
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of every document; ``tokenizers`` is the folder
    of the vocabulary, by default the one that TOKENIZER_DIR names."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return encode_texts(table(spark, tables_dir, "documents"), os.path.join(folder, RANKS), digests_only=True)
