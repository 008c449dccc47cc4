"""Token ids of texts with more words than the encoder remembers."""

import random
from array import array

from tokenizers import Tokenizer

from fleetlens.llm import tokens


def test_ids_stay_right_while_words_are_forgotten(monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_WORDS", 20)
    monkeypatch.setattr(tokens, "MET_SLOTS", 64)
    definition = tokens.read_definition(tokens.default_tokenizer())
    encoder, plain = tokens.WordIds(definition), Tokenizer.from_str(definition)
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdeXYZé,.'9", k=rng.randrange(1, 6))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=40)) for _ in range(60)] + ["", " ", "two  spaces \n end ", None]
    for text in texts:
        expected = plain.encode(text or "", add_special_tokens=False).ids
        assert encoder.of(text) == array("I", expected).tobytes()
