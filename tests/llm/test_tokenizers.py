"""Token ids and counts against the libraries that the tokenizer files belong to."""

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tessera.llm.piece_tokenizer import encode_and_decode, tokenizer
from tessera.llm.token_counts import CountingTransducer, count_tokens

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

ODD = [
    "", " ", "   a", " a ", "\n\n x", "a\n b", "▁▁x", "x▁y", "<s>", "<0x0A>", "\x00a", "日本語テキスト", "🎉🎉 emoji", "É́",
    "a" * 5000, "ab" * 3000, "thes" * 2000 + "x", " " * 5000 + "the" + " " * 77, "<|endoftext|>", "a<|startoftext|>b",
    "ΑΣ ΣΑΣ", "İstanbul", "it's don't I'll 'S", "１２３ 123", "\x1c\x85 a", "!!!" * 300, "x\ua7cby \ua7dc\ua7dc, \u1c89 a\U00010d50b",
    *(" " * n + "the" for n in range(1, 80)),
]


def made_up(letters: str, count: int = 600) -> list[str]:
    """Random texts, made up for the test."""
    draw = random.Random(1)
    return ["".join(draw.choice(letters) for _ in range(draw.randrange(250))) for _ in range(count)]


@pytest.fixture(scope="module")
def texts(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text").collect()
    return ODD + made_up("esntha rioe") + made_up("abcdefghij  \n.,eéß在的'1") + [r.text for r in rows]


def test_piece_ids_and_decoded_texts_equal_the_librarys(texts):
    with open(PIECES, "rb") as file:
        model = file.read()
    library = SentencePieceProcessor(model_proto=model)
    found = tokenizer(model).encode(texts)
    expected = [library.encode(x, add_bos=True, add_eos=True) for x in texts]
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == expected
    assert tokenizer(model).decode(found) == [library.decode(x) for x in expected]


def test_decoding_broken_bytes_and_ids_without_text():
    with open(PIECES, "rb") as file:
        model = file.read()
    library = SentencePieceProcessor(model_proto=model)
    for ids in ([], [1], [0], [3 + 0xE6, 3 + 0x97], [3 + 0xFF, 400, 3 + 0xC3], [1, 2, 300]):
        assert tokenizer(model).decode([np.array(ids, "<u4").tobytes()]) == [library.decode(ids)]


def test_token_counts_equal_the_librarys(texts):
    with open(WORDS, encoding="utf-8") as file:
        counter = CountingTransducer(file.read())
    expected = Tokenizer.from_file(WORDS).encode_batch(texts, add_special_tokens=False)
    assert counter.count(texts) == [len(x.ids) for x in expected]


def test_token_counts_of_words_of_many_chunks():
    draw = random.Random(2)
    letters = lambda choice, n: "".join(draw.choice(choice) for _ in range(n))
    periodic = [(letters("abcdethn", n) * 3000)[: 2000 + n] for n in range(1, 90)]
    words = ["s" * 7000 + "h" * 7000, "mm" * 4000 + "z", letters("esntharioe", 30_000), letters("a" * 200 + "b", 30_000), *periodic]
    words += ["e" * n for n in (63, 64, 65, 127, 128, 129)]
    with open(WORDS, encoding="utf-8") as file:
        counter = CountingTransducer(file.read())
    expected = Tokenizer.from_file(WORDS).encode_batch(words, add_special_tokens=False)
    assert counter.count_words(words).tolist() == [len(x.ids) for x in expected]


def test_null_texts_repeated_rows_and_clashing_columns(spark):
    rows = [(1, None, "x"), (2, "", "y"), (2, "", "y"), (3, "the cat", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string")
    ids = {r.doc_id: (len(r.token_ids) // 4, r.decoded) for r in encode_and_decode(docs, PIECES).collect()}
    assert ids == {1: (2, ""), 2: (2, ""), 3: (4, "the cat")}
    assert sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in count_tokens(docs, WORDS).collect()) == [(1, 0, 0), (2, 0, 0), (2, 0, 0), (3, 7, 2)]
    assert count_tokens(docs.limit(0), WORDS).count() == encode_and_decode(docs.limit(0), PIECES).count() == 0
