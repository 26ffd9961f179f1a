"""Encode texts with a merge-type SentencePiece vocabulary and decode them.

Adjacent symbol pairs wait in an agenda ordered by the score of the piece they
would form.  Words repeat, so each is merged once per worker and then looked
up; every new one is checked against the sentencepiece library.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from .common import stream, table

MODEL = "piece_bpe_32k.model"
#: Words that a worker remembers; as many that it met before are kept beside them.
REMEMBERED = 150_000

_SPACE = "▁"
_WORDS = re.compile(f"\n|{_SPACE}+[^{_SPACE}\n]*|[^{_SPACE}\n]+")


class PieceEncoder:
    """Encoder for the serialized model ``proto``."""

    def __init__(self, proto: bytes):
        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=proto)
        special = lambda i: lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i)
        self.ids = {lib.id_to_piece(i): i for i in range(lib.vocab_size()) if not special(i)}
        self.scores = {piece: -lib.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(_SPACE in p.lstrip(_SPACE) or ("\n" in p and p != "\n") for p in self.ids):
            raise ValueError("pieces that reach across words are not supported")
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merge(self, word: str) -> list[int]:
        """Ids of one word: the best pair first, the leftmost of equals."""
        scores, size = self.scores, len(word)
        parts: list[str | None] = list(word)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        agenda = [(scores[p], i, p) for i in range(size - 1) if (p := word[i : i + 2]) in scores]
        heapify(agenda)
        while agenda:
            _, left, pair = heappop(agenda)
            right = after[left]
            if parts[left] is None or right >= size or parts[left] + parts[right] != pair:
                continue
            parts[left], parts[right] = pair, None
            after[left] = follow = after[right]
            if follow < size:
                before[follow] = left
                if (p := pair + parts[follow]) in scores:
                    heappush(agenda, (scores[p], left, p))
            if (lead := before[left]) >= 0 and (p := parts[lead] + pair) in scores:
                heappush(agenda, (scores[p], lead, p))
        out: list[int] = []
        for part in parts:
            if part is not None:
                found = self.ids.get(part)
                out += [found] if found is not None else [self.bytes[b] for b in part.encode()]
        return out

    def learn(self, words: set[str]) -> None:
        """Merge new words and hold them against the library."""
        words = sorted(words)
        found = [self.merge(w) for w in words]
        # After a line break the library adds nothing in front of a word.
        for word, ids, expected in zip(words, found, self.library.encode(["\n" + w for w in words], num_threads=1)):
            if ids != expected[2:]:
                raise ValueError(f"the sentencepiece library encodes {word!r} as {expected[2:]}, not {ids}")
            self.known[word] = array("I", ids).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, begin and end included, as unsigned 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        split = [_WORDS.findall(_SPACE + t.replace(" ", _SPACE)) if t else [] for t in texts]
        new = {w for words in split for w in words} - self.known.keys()
        again = new & self.older.keys()
        self.known.update((w, self.older[w]) for w in again)
        self.learn(new - again)
        first, last = (array("I", [i]).tobytes() for i in (self.library.bos_id(), self.library.eos_id()))
        known = self.known.__getitem__
        return [first + b"".join(map(known, words)) + last for words in split]


@lru_cache(maxsize=1)
def _encoder(proto: bytes) -> PieceEncoder:
    return PieceEncoder(proto)


def encode_texts(documents: DataFrame, model: str, digests_only: bool = False) -> DataFrame:
    """One row per document: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the
    ids as little-endian unsigned 32-bit integers), ``decoded_sha256`` (of the
    decoded text) and, unless ``digests_only``, ``ids`` and ``decoded``.

    ``model`` is the path of a merge-type SentencePiece model that the driver
    can read.  Whole texts get a begin and an end id; NULL is empty.  A result
    that differs from the library's stops the job.  Other columns are ignored.
    """
    with open(model, "rb") as f:
        proto = f.read()

    def run(batches):
        encoder = _encoder(proto)
        for batch in stream(batches, 2 << 20):
            ids = encoder.encode([t or "" for t in batch["text"].to_pylist()])
            listed = [array("I", i).tolist() for i in ids]
            decoded = encoder.library.decode(listed, num_threads=1)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(map(len, listed), pa.int64()),
                pa.array([hashlib.sha256(i).hexdigest() for i in ids]),
                pa.array([hashlib.sha256(d.encode()).hexdigest() for d in decoded]),
                *([] if digests_only else [pa.array(ids, pa.binary()), pa.array(decoded, pa.string())]),
            ], names)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids binary, decoded string" * (not digests_only)
    names = [field.split()[0] for field in schema.split(", ")]
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of every document; ``tokenizers`` is the folder
    of the vocabulary, by default the one that TOKENIZER_DIR names."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return encode_texts(table(spark, tables_dir, "documents"), os.path.join(folder, MODEL), digests_only=True)
