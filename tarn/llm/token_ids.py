"""Token ids of whole texts from a vocabulary file of the ``tokenizers`` library.

The library spends microseconds on each word, and most words of a corpus recur.  Texts are therefore cut at
white space, which this kind of tokenizer never joins across, and each worker keeps the ids of the words it
has seen in a table of bounded size.  New words of letters alone go to the library joined by spaces, since a call
for each word costs more than its ids.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

#: Texts with one of these go to the library whole: markers of special tokens, separators that Python's
#: split() takes for white space, and a letter whose lower case depends on its place.
_WHOLE = ("<|", "\x1c", "\x1d", "\x1e", "\x1f", "Σ")
_TAIL = ".,;:!?\"'()[]{}*%$&#|<>=/+-_"
_PLAIN = "the quick brown fox jumps over a lazy dog"
_WORKER: dict[int, WordTokenizer] = {}


def vocabulary(spark: SparkSession, path: str | None = None, name: str = "word_bpe_49k.json") -> Broadcast:
    """The vocabulary file (a few MB) for all tasks; ``path`` defaults to ``name`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


class WordTokenizer:
    """Encodes texts with a lower-casing tokenizer that drops white space; ``limit`` bounds the kept words."""

    def __init__(self, vocabulary_json: str, limit: int = 1_000_000):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary_json)
        self.limit = limit
        self.known: dict[str, bytes] = {}
        self.plain = self.tokenizer
        normal, cut = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if (not normal or normal.normalize_str(_PLAIN) == _PLAIN) and (
            cut and [x for x, _ in cut.pre_tokenize_str(_PLAIN)] == _PLAIN.split()
        ):
            # Such words reach the model as they are, so the costly steps before it can be left out for them.
            self.plain = Tokenizer.from_str(vocabulary_json)
            self.plain.normalizer, self.plain.pre_tokenizer = None, WhitespaceSplit()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        words = self.tokenizer.get_vocab()
        self.last = np.zeros(max(words.values(), default=0) + 1, bool)  # whether an id ends a word
        self.last[[x for word, x in words.items() if suffix and word.endswith(suffix)]] = True

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _encode_joined(self, words: list[str], tokenizer: Tokenizer) -> list[bytes]:
        """Ids of words of letters alone; one by one if the tokenizer cuts any of them or does not mark their ends."""
        ids = np.array(tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.int64)
        ends = np.flatnonzero(self.last[ids]) + 1
        if len(ends) != len(words):
            return self._encode(words)
        data, cuts = ids.astype("<u4").tobytes(), [0, *(4 * ends).tolist()]
        return [data[a:b] for a, b in zip(cuts[:-1], cuts[1:])]

    def _learn(self, new: set[str]) -> list[str]:
        """Add new words to the known ones; returns those to forget after use, as the table is full.

        A word's closing punctuation is a token of its own, so stem and tail are looked up.
        """
        parts, plain, letters, others = {}, [], [], []

        def sort(words: set[str]) -> None:
            for word in words:
                if word.isalpha():
                    (plain if word.isascii() else letters).append(word)
                    continue
                stem = word.rstrip(_TAIL)
                if stem and stem != word and stem[-1].isalnum():
                    parts[word] = stem, word[len(stem) :]
                else:
                    others.append(word)

        sort(new)
        sort(set(chain.from_iterable(parts.values())).difference(self.known, new))
        full, known = len(self.known) >= self.limit, self.known
        known.update(zip(others, self._encode(others)))
        for words, tokenizer in ((plain, self.plain), (letters, self.tokenizer)):
            if words:
                known.update(zip(words, self._encode_joined(words, tokenizer)))
        for word, (stem, tail) in parts.items():
            known[word] = known[stem] + known[tail]
        return [*plain, *letters, *others, *parts] if full else []

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        out: list[bytes | None] = [None] * len(texts)
        for first in range(0, len(texts), 500):
            split = {}
            for k in range(first, min(first + 500, len(texts))):
                if any(x in texts[k] for x in _WHOLE):
                    out[k] = self._encode([texts[k]])[0]
                else:
                    split[k] = texts[k].lower().split()
            new = set(chain.from_iterable(split.values())).difference(self.known)
            extra = self._learn(new) if new else []
            for k, text in split.items():
                out[k] = b"".join(map(self.known.__getitem__, text))
            for word in extra:
                del self.known[word]
        return out


def encode(column: pa.Array, vocabulary: Broadcast) -> list[bytes]:
    """``column``'s texts (null: empty) as ids, with this worker's tokenizer for ``vocabulary``."""
    if vocabulary.value is not None and id(vocabulary.value) not in _WORKER:
        _WORKER.clear()
        _WORKER[id(vocabulary.value)] = WordTokenizer(vocabulary.value)
    return _WORKER[id(vocabulary.value)].encode([x or "" for x in column.to_pylist()])


def forget_words() -> None:
    """Free this worker's table of known words, which holds hundreds of MB; the next task to need one starts afresh."""
    _WORKER.clear()
