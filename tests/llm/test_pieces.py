import hashlib
import os
import struct

import sentencepiece

from thermocline.llm.pieces import MODEL, encode_texts


def test_equals_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [
        None, "", " ", "  two  spaces ", "a▁b▁", "▁", "line\nbreak\n\n indented", "\n", "tab\there\r\n", "nul\0char",
        "<s> </s> <unk> <0x41>", "Ünïcödé ﬁ ａＡ", "\U0001f600\U0001f469‍\U0001f680 x", "漢字かな交じり文", "aaaaaaaaaaaaaaaaaaaaaaaaa",
        "ab" * 5000, "The quick brown fox, " * 300, "don't 1234567890 http://a.b/c?d=e&f",
    ]
    rows = [(i, t, 0) for i, t in enumerate([*texts, texts[3]])]
    got = {r.doc_id: r for r in encode_texts(spark.createDataFrame(rows, "doc_id long, text string, ids int"), path).collect()}
    for i, text, _ in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        decoded = library.decode(ids)
        assert (got[i].n_tokens, got[i].ids_sha256, bytes(got[i].ids)) == (len(ids), hashlib.sha256(packed).hexdigest(), packed)
        assert (got[i].decoded, got[i].decoded_sha256) == (decoded, hashlib.sha256(decoded.encode()).hexdigest())


def test_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
