import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from orderlens.llm.bpe import WordTable, decode_documents, encode_documents
from tests.llm.samples import documents, odd_rows

#: Texts with special tokens, odd white space, and characters of many and recent scripts.
TEXTS = [
    "<|endoftext|>a<|endoftext|><|endoftext|> b", "<|endoftext", "it's we'LL 'tis  \n\n x\t\ty  ", "a\u00a0b\u2003c\u3000 d\x85e\x1cf\x1fg",
    "汉字かな한글 ไทย हिन्दी עברית العربية ქართული ᏣᎳᎩ", "½ ² Ⅷ ৪ 12345", "😀👩‍👩‍👧 🫨 🪿", "\u088f\ua7ce\u0c5c \U00010940\U0002ebf0 x", "\x00\ufeff\ufffd", "aͯ́b",
]


def test_ids_match_the_tokenizer(spark, tokenizer_file, sf001):
    stored = [(r.doc_id + 1000, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    rows = odd_rows() + [(100 + i, text) for i, text in enumerate(TEXTS)] + stored
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encoded = encode_documents(documents(spark, rows), tokenizer_file)
    found = decode_documents(encoded, tokenizer_file).collect()
    ids = [tokenizer.encode(text or "", add_special_tokens=False).ids for _, text in rows]
    expected = [(i, of, tokenizer.decode(of, skip_special_tokens=False)) for (i, _), of in zip(rows, ids)]
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_every_letter_is_cut_alike(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        table = WordTable(file.read())
    for start in range(0, 0x110000, 64):
        text = "".join(f"a{chr(c)}b{chr(c)}{chr(c)}1 {chr(c)}-{chr(c)}" for c in range(start, start + 64) if not 0xD800 <= c < 0xE000)
        cut = [text[a:b] for _, (a, b) in table.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        words, counts = table.words(pa.array([text, "", text], pa.large_string()))
        assert words.to_pylist() == cut * 2 and counts.tolist() == [len(cut), 0, len(cut)], hex(start)


def test_endings_and_white_space_are_cut_alike(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        table = WordTable(file.read())
    parts = ["'", "'", "s", "t", "re", "ll", "d", " ", " ", "  ", "\n", "\t", "5", "!", "a", "é", "\u3000"]
    chosen = random.Random(7)
    texts = ["".join(chosen.choices(parts, k=chosen.randrange(12))) for _ in range(20_000)]
    cut = [[text[a:b] for _, (a, b) in table.tokenizer.pre_tokenizer.pre_tokenize_str(text)] for text in texts]
    words, counts = table.words(pa.array(texts, pa.large_string()))
    assert counts.tolist() == [len(of) for of in cut]
    assert words.to_pylist() == [word for of in cut for word in of]


@pytest.mark.parametrize("ids", [[], [None], [[]], [[50256, 64], None]])
def test_decodes_null_and_empty_ids(spark, tokenizer_file, ids):
    encoded = spark.createDataFrame([(i, of) for i, of in enumerate(ids)], "doc_id long, ids array<int>")
    texts = {None: None, (): "", (50256, 64): "<|endoftext|>a"}
    assert [r.text for r in decode_documents(encoded, tokenizer_file).orderBy("doc_id").collect()] == [texts[of and tuple(of) if of is None else tuple(of)] for of in ids]
