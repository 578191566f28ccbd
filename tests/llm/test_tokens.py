"""Token ids of texts put together from remembered pieces equal those of the tokenizer."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from patchlake.llm import tokens

# Made-up parts of texts, with all kinds of white space and characters beside them.
PARTS = ["a", "The", "é", "ß", "1", "'s", "don't", ".", ",", "!", " ", " ", " ", "  ", "\n", "\r\n", "\t", "\x85", "\xa0", " ", " ", " ", "　", "”", "»", "か", "😀", "́", "<|endoftext|>", "×", "\x00"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_the_tokenizer(name):
    path, draw = os.path.join(os.environ["TOKENIZER_DIR"], name), random.Random(5)
    texts = [None, "", " ", "\n", *("".join(draw.choices(PARTS, k=draw.randrange(14))) for _ in range(5000))]
    want = [e.ids for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    ids, sizes = tokens.TextEncoder(path).encode(pa.array(texts))
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == want
    assert [len(x) for x in tokens.TextEncoder(path).encode(pa.array([None, ""]))] == [0, 2]


def test_repeated_words_are_looked_up_once_for_many_texts():
    encoder = tokens.TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    looked_up = []

    class Places(tokens._Places):
        def __getitem__(self, piece):
            looked_up.append(piece)
            return super().__getitem__(piece)

    encoder.places = Places()
    encoder.encode(["one two two.", None, "two two one"] * 50)
    assert len(looked_up) == len(set(looked_up))
