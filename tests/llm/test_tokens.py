"""Token counts and encodings against the tokenizer libraries themselves."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from tillscope.llm.byte_bpe import decode, encode, with_decoding, with_encoding, with_round_trip
from tillscope.llm.byte_pairs import load_json, read_file, slices
from tillscope.llm.pre_tokens import symbol_table
from tillscope.llm.token_counts import count_tokens, whole_tokens, with_token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
JSON, RANKS = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/byte_bpe_multi_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def odd_texts() -> list[str]:
    rng = random.Random(5)
    parts = [*"  \n\t'strevmdl aé1२!?　中\0\x1c՘", "'ll", "'re", "<|endoftext|>", "word", " The"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 16))) for _ in range(3000)]
    return texts + ["", " ", "ab" * 900, "é" * 300, "one two " * 200_000]


@pytest.fixture(scope="module")
def encoding():
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, read_file(RANKS).splitlines())}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_counts_equal_the_library():
    library, raw = Tokenizer.from_file(JSON), read_file(JSON)
    for text in odd_texts():
        assert count_tokens(text, raw) == len(library.encode(text, add_special_tokens=False).ids), text[:60]


def test_whole_tokens_encode_alone():
    vocabulary = load_json(read_file(JSON))
    library = Tokenizer.from_file(JSON)
    sample = random.Random(1).sample(sorted(whole_tokens(vocabulary)), 500)
    assert all(len(library.encode(t, add_special_tokens=False).ids) == 1 for t in sample)


def test_encoding_equals_the_library_and_decodes_back(encoding):
    texts, raw = odd_texts(), read_file(RANKS)
    for text, (ids, ends) in zip(texts, encode(texts, raw, symbol_table()), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == encoding.encode_ordinary(text), text[:60]
        assert decode(ids, ends, raw) == text.encode()


def test_slices_join_to_the_text():
    text = "a bc  def\n" * 50
    parts = list(slices(text, 7))
    assert "".join(parts) == text and len(parts) > 40 and list(slices("x" * 99, 7)) == ["x" * 99]


def test_columns_and_missing_texts(spark):
    docs = spark.createDataFrame([(1, "hi there", 9), (1, "hi there", 9), (2, None, 9), (None, "", None)],
                                 "doc_id long, text string, n_tokens int")
    counted = with_token_counts(docs, JSON)
    assert counted.columns == docs.columns
    assert sorted(r.n_tokens for r in counted.collect()) == [0, 0, 2, 2]
    decoded = with_decoding(with_encoding(docs, RANKS), RANKS)
    assert sorted(bytes(r.decoded).decode() for r in decoded.collect()) == ["", "", "hi there", "hi there"]
    assert with_round_trip(docs, RANKS).where("doc_id = 2").first().n_tokens == 0
    assert with_round_trip(docs.limit(0), RANKS).count() == with_token_counts(docs.limit(0), JSON).count() == 0
