"""Periodic runs against a search over all starts and periods, on small made-up texts."""

import random

import pytest

from logflow.llm.periodic_runs import find_runs, periodic_runs

SCHEMA = "doc_id long, text string, id long, runs string, start int"


def runs_by_search(words, least_words, least_repeats):
    found, n = [], len(words)
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length, part = end + period - start, words[start:end + period]
            smallest = not any(part[d:] == part[:-d] for d in range(1, period))
            if end > start and smallest and length >= max(least_words, least_repeats * period):
                found.append((start, length, period))
            start = end + 1
    return sorted(found)


def test_runs_equal_a_full_search():
    pick = random.Random(5)
    for _ in range(600):
        texts = []
        for _ in range(pick.randint(1, 4)):
            phrase = [pick.choice("abc") for _ in range(pick.randint(0, 6))]
            parts = [phrase * pick.randint(0, 5) + [pick.choice("abc")] * pick.randint(0, 3) for _ in range(3)]
            texts.append(sum(parts, []))
        least_repeats = pick.randint(3, 5)
        expected = [(i, *run) for i, words in enumerate(texts) for run in runs_by_search(words, 6, least_repeats)]
        assert list(map(tuple, periodic_runs(texts, 6, least_repeats).tolist())) == expected


def test_repeats_are_cut_and_odd_rows_kept(spark):
    texts = {1: None, 2: "", 3: " \n ", 4: "so and so and so and so and so on", 5: "a\u0085b " * 7 + "é",
             6: "go " * 300_000, 7: "no runs in here at all"}
    rows = [(i, text, 1, "x", 2) for i, text in texts.items()] + [(None, texts[4], 1, "x", 2), (4, texts[4], 1, "x", 2)]
    found = find_runs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: (r.n_words, [tuple(run) for run in r.runs], r.collapsed) for r in found}
    assert by_id[4] == by_id[None] == (10, [(0, 9, 2)], "so and on")
    assert by_id[1] == by_id[2] == by_id[3] == (0, [], "")
    assert by_id[5] == (8, [(0, 7, 1)], "a\u0085b é")
    assert by_id[6] == (300_000, [(0, 300_000, 1)], "go")
    assert by_id[7] == (6, [], texts[7])
    assert find_runs(spark.createDataFrame([], SCHEMA)).count() == 0
    with pytest.raises(ValueError):
        find_runs(spark.createDataFrame([], SCHEMA), least_repeats=2)
