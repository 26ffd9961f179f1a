import base64
import hashlib
import heapq
import os
import random
from array import array

import pytest
import tiktoken

from thermocline.llm import byte_pairs
from thermocline.llm.byte_pairs import RANKS, BytePairEncoder, RankQueue, encode_texts, split_pattern

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


@pytest.fixture(scope="module")
def library(path):
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def encoder(path):
    with open(path, "rb") as f:
        return BytePairEncoder(f.read(), split_pattern(0x100), split_pattern(0x110000))


def test_equals_the_library(spark, path, library):
    texts = [
        None, "", " ", "  two  spaces ", "line\nbreak\n\n indented\t\r\n", "nul\0char", "<|endoftext|>", "we'll it's 'sad I'VE",
        "Ünïcödé ﬁ ａＡ é", "\U0001f600\U0001f469‍\U0001f680 x", "漢字かな交じり文", "١٢٣ ⅷ ½", "a b  c\x1c\x85d",
        "a" * 3000, "ab" * 5000, "x-_=" * 2000, " " * 4000 + "end", "The quick brown fox, " * 300,
    ]
    rows = [(i, t, 0) for i, t in enumerate([*texts, texts[3]])]
    got = {r.doc_id: r for r in encode_texts(spark.createDataFrame(rows, "doc_id long, text string, ids int"), path).collect()}
    for i, text, _ in rows:
        ids = library.encode_ordinary(text or "")
        assert (got[i].n_tokens, bytes(got[i].ids)) == (len(ids), array("I", ids).tobytes()), text
        assert got[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert bytes(got[i].decoded) == (text or "").encode()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_every_character_is_split_as_by_the_library(encoder, library):
    codes = [c for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    for at in range(0, len(codes), 4096):
        text = "".join(f"a{chr(c)}1{chr(c)} {chr(c)}" for c in codes[at : at + 4096])
        assert encoder.encode([text])[0].tolist() == library.encode_ordinary(text)


def test_random_words_merge_as_in_the_library(encoder, library):
    rng = random.Random(5)
    for alphabet in ("ab", "etaoin", "the and ing", "=-", "é中\U0001f600"):
        for size in (2, 3, 7, 40, 900):
            text = "".join(rng.choices(alphabet, k=size))
            assert encoder.encode([text])[0].tolist() == library.encode_ordinary(text)


def test_long_texts_come_in_blocks(encoder, library, monkeypatch):
    text = "one two  three\n\n" * 50
    monkeypatch.setattr(byte_pairs, "_BLOCK", 7)
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 3)
    assert encoder.encode([text])[0].tolist() == library.encode_ordinary(text)


def test_words_of_a_batch_do_not_mix(encoder, library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "_MERGED", 50)
    rng = random.Random(6)
    texts = [" ".join("".join(rng.choices("abcdeé", k=rng.randrange(1, 12))) for _ in range(rng.randrange(9))) for _ in range(300)]
    assert [ids.tolist() for ids in encoder.encode(texts)] == library.encode_ordinary_batch(texts)


def test_queue_takes_the_least_rank_and_then_the_leftmost():
    rng = random.Random(1)
    queue, held = RankQueue(), []
    for _ in range(3000):
        if held and rng.random() < 0.45:
            rank = queue.first()
            assert (rank, heapq.heappop(queue.buckets[rank])) == min(held)
            if not queue.buckets[rank]:
                queue.close(rank)
            held.remove(min(held))
        else:
            item = rng.choice([0, 255, 256, 70_000, rng.randrange(100_000)]), rng.randrange(10**6)
            queue.put(*item)
            held.append(item)


def test_unusable_vocabularies_are_refused():
    with pytest.raises(ValueError, match="no token for the bytes"):
        BytePairEncoder(b"YQ== 0\n", "a", "a")
    lines = [base64.b64encode(bytes([b])) + b" %d" % b for b in range(256)] + [base64.b64encode(b"a\xff") + b" 256"]
    with pytest.raises(ValueError, match="no UTF-8 text"):
        BytePairEncoder(b"\n".join(lines), "a", "a")


def test_empty_table(spark, path):
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
