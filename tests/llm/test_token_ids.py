"""Words reach the tokenizer library in few calls, with the ids that it gives whole texts."""

import os

import numpy as np
from tokenizers import Tokenizer

from tarn.llm.token_ids import WordTokenizer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made up for the test: letters with marks, digits, punctuation and spaces in unusual places.
TEXTS = ["Don't stop, the été x́ ends...", "ǅ ŉn ß ﬁ Å 漢字 日本語です हिन्दी", "a1b2 c3. x's 'll", "", "  zero​width", "the end"]


def _words() -> WordTokenizer:
    with open(PATH, encoding="utf-8") as file:
        return WordTokenizer(file.read())


def test_ids_equal_those_of_whole_texts():
    plain, words = Tokenizer.from_file(PATH), _words()
    wanted = [np.array(plain.encode(x, add_special_tokens=False).ids, "<u4").tobytes() for x in TEXTS]
    assert words.encode(TEXTS) == wanted
    words.limit = 0  # a full table keeps no further words
    before = len(words.known)
    assert words.encode(["quite another text, été"]) == [
        np.array(plain.encode("quite another text, été", add_special_tokens=False).ids, "<u4").tobytes()
    ]
    assert len(words.known) == before


def test_words_of_letters_are_not_encoded_one_by_one(monkeypatch):
    words, single = _words(), []
    encode = words._encode
    monkeypatch.setattr(words, "_encode", lambda texts: single.extend(texts) or encode(texts))
    words.encode(["Alpha beta, gamma. Été"])
    assert sorted(single) == [",", "."]
