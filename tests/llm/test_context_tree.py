"""The context tree is counted and weighed in parts of bounded size, with the same scores."""

import numpy as np

from tarn.llm import context_tree as ct

# Made up for the test.
TEXTS = ["the cat sat on the mat", "a cat and a dog", "", "the dog sat", "zebra zebra zebra"]


def test_each_decision_is_weighed_alone():
    grams = np.array([0x616263, 0x616264, 0x616363, 0x616263], np.uint64)
    parts = list(ct.gram_nodes(grams, np.array([2, 1, 1, 3])))
    assert [int((zeros + ones).sum()) for _, zeros, ones in parts] == [7] * 8
    assert all(((nodes & np.uint64(255)) >> np.uint64(step) == 1).all() for step, (nodes, _, _) in enumerate(parts))


def test_small_parts_give_the_same_scores(spark, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").coalesce(1)

    def scores() -> list[tuple]:
        found = ct.code_lengths(docs, ct.learn(docs)).orderBy("doc_id").collect()
        return [(r["doc_id"], r["n_tokens"], r["n_known"], round(r["base_score"], 6), round(r["score"], 3)) for r in found]

    wanted = scores()
    monkeypatch.setattr(ct, "_GRAMS_AT_ONCE", 7)
    monkeypatch.setattr(ct, "_BYTES_AT_ONCE", 10)
    assert scores() == wanted
