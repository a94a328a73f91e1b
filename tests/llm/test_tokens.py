"""Word by word encoding compared with whole texts, also when the memory of words is full."""

import random

import pytest
from tokenizers import Tokenizer

from shoplens.llm import jobs, tokens


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_those_of_whole_texts(monkeypatch, name):
    monkeypatch.setattr(tokens, "KEPT_WORDS", 300)
    path = jobs.tokenizer_path(name)
    encoder, whole = tokens.WordEncoder(tokens.read_tokenizer(path)), Tokenizer.from_file(path)
    rng = random.Random(6)
    # Made-up words with everything that the encoder treats in its own way.
    parts = ["the", "Stone", "RIVER", "café", "ÉTÉ", "it's", "don't", "12", "x9", ".", ",", "..", "a.b", "", "~", "\r", "\n", "<|endoftext|>",
             "é", "straße", "\t", "!", "I'LL", "'s", " ", "漢字", "🙂", "under_score", "ß.", "A,"]
    for _ in range(150):
        texts = [" ".join("".join(rng.choices(parts, k=rng.choice([1, 1, 1, 2]))) + rng.choice(["", "", ".", ",", "s"])
                          for _ in range(rng.randint(0, 8))) for _ in range(5)]
        for text, ids in zip(texts, encoder.encode(texts)):
            assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_stops_capitals_and_lines_make_no_new_words():
    encoder = tokens.WordEncoder(tokens.read_tokenizer(jobs.tokenizer_path("word_bpe_49k.json")))
    list(encoder.encode(["The été. The house, the House\nand", "ÉTÉ, and House. the"]))
    assert set(encoder._known) == {"the", "été", "house", "and", ".", ","}
