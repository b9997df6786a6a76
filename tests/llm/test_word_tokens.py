"""Token ids of words put together against those of the tokenizer for the whole text."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

from starweave.llm import packing
from starweave.llm.packing import WordTokens

rng = random.Random(13)
SIGNS = "aBcéÉßİIıŞñœžΣςσДж中文𝒳0123456789.,;:!?%$#&*()|/-'\"_@[]{}́‍ 😀👩🏽 \t\n  "


def test_ids_equal_the_tokenizers():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole, by_word = Tokenizer.from_file(path), WordTokens(path)
    texts = ["EDİ* İ. İ", "don't DON'T İ's", *("".join(rng.choices(SIGNS, k=rng.randrange(40))) for _ in range(20_000))]
    for text in texts:
        ids = whole.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(by_word(text), "<u4").tolist() == ids, ascii(text)


def test_words_are_right_when_memory_is_full(monkeypatch):
    monkeypatch.setattr(packing, "KNOWN_WORDS", 20)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole, by_word = Tokenizer.from_file(path), WordTokens(path)
    for _ in range(500):
        text = " ".join("".join(rng.choices("abAB.,'1", k=rng.randrange(1, 4))) for _ in range(12))
        assert np.frombuffer(by_word(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
