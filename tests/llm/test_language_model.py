"""The language model: exact counts, probabilities that add up, and held-out gain. All texts are made up."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from logflow.llm.language_model import LogBilinear, Vocabulary, score_texts, tokens_of

SCHEMA = "doc_id long, text string, word string, n int, row long"
LANGUAGES = [[start + middle + end for start in "bdgkl" for middle in "aeiou" for end in ends]
             for ends in (["st", "rd", "pe"], ["nu", "ma", "xi"])]


def prose(seed):
    pick = random.Random(seed)
    return " ".join(pick.choice(LANGUAGES[seed % 2]) for _ in range(pick.randint(20, 80)))


def test_base_scores_are_exact_and_the_model_is_better(spark):
    texts = {i: prose(i) for i in range(400)}
    texts |= {400: None, 401: "", 402: "Unseen BAST\u0085 words " + "w" * 5000, 403: "go " * 100_000}
    rows = [(i, text, "x", 1, 2) for i, text in texts.items()] + [(None, texts[3], "x", 1, 2)]
    learn = F.col("doc_id") % 10 != 0
    found = score_texts(spark.createDataFrame(rows, SCHEMA), learn).collect()
    assert len(found) == len(rows)

    counts = Counter(token for i, text in texts.items() if i % 10 for token in tokens_of(text))
    total = sum(counts.values())
    held_out = []
    for row in found:
        tokens = tokens_of(texts[3 if row.doc_id is None else row.doc_id])
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens)
        assert row.base_score == pytest.approx(base)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(t in counts for t in tokens), total)
        assert row.learnt == bool(row.doc_id is not None and row.doc_id % 10)
        if not row.learnt and row.doc_id is not None and row.doc_id < 400:
            held_out.append((row.score - base) / len(tokens))
    # Knowing which of two languages a text is in is worth up to log10(2) a word.
    assert np.mean(held_out) > 0.15


def test_probabilities_of_all_words_add_up_to_one():
    words, counts = [b"", b"aa", b"bb", b"caa"], [9, 5, 3, 2]
    vocabulary = Vocabulary(words, counts, np.zeros(256))
    weights = LogBilinear(vocabulary.shares).flat()
    weights = np.random.default_rng(1).normal(0, 0.5, len(weights)).astype(np.float32)
    model = LogBilinear(vocabulary.shares).load(weights)
    every_class = np.arange(len(vocabulary.shares), dtype=np.int16)
    before = np.ones((4, len(every_class)), np.int16)
    assert np.exp(model.log_shares(every_class, before)).sum() == pytest.approx(1, abs=1e-4)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 1, 2)], SCHEMA)
    row = score_texts(docs, F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)
    assert row.base_score == row.score == pytest.approx(0)
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0
