"""Runs of words that repeat with a fixed period, such as a phrase said over and over.

Factors of 1, 2, 4, ... words are named, each name put together from the two
halves' names, so equal factors have equal names. Where a factor of L words
comes again at most L words later, both stand within twice that length. Such
occurrences form arithmetic progressions, and their step is the smallest period
of the text they cover. Neighbouring positions with the same step extend each
other to the whole run. Of every L only steps above L/2 count, so no run is
found twice. Factors that do not repeat are left out of longer ones; ordinary
text is done after a few rounds.
"""

from __future__ import annotations

from functools import partial
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.llm.texts import map_columns, text_portions


def split_words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8, parted by ASCII white space only."""
    return (text or "").encode("utf-8").split()


def periodic_runs(texts: list[list], least_words: int, least_repeats: int) -> np.ndarray:
    """(text number, start, length, period) of each text's runs, by text, start and period."""
    sizes = np.array([len(words) for words in texts])
    owner = np.repeat(np.arange(len(texts)), sizes)
    numbers: dict = {}
    words = np.fromiter((numbers.setdefault(w, len(numbers)) for text in texts for w in text), np.int64, len(owner))
    places, names = np.arange(len(owner)), owner * len(numbers) + words
    found, length = [], 1
    while len(places):
        order = np.argsort(names, kind="stable")
        ordered, again = places[order], names[order][1:] == names[order][:-1]
        step = np.diff(ordered)
        near = again & (step <= length) & (2 * step > length)
        found.append(_joined(ordered[:-1][near], step[near], length))

        repeated = np.append(again, False) | np.insert(again, 0, False)
        name_at = np.full(len(owner), -1)
        name_at[ordered[repeated]] = np.insert(np.cumsum(~again), 0, 0)[repeated]
        places = np.flatnonzero(name_at[:-length] >= 0)
        places = places[(name_at[places + length] >= 0) & (owner[places + length] == owner[places])]
        names = name_at[places] * len(owner) + name_at[places + length]
        length *= 2
    start, size, period = np.concatenate([np.empty((3, 0), np.int64), *found], axis=1)
    long = size >= np.maximum(least_words, least_repeats * period)
    start, size, period = start[long], size[long], period[long]
    runs = np.column_stack([owner[start], start - (np.cumsum(sizes) - sizes)[owner[start]], size, period])
    return runs[np.lexsort((period, start))]


def _joined(places: np.ndarray, steps: np.ndarray, length: int) -> np.ndarray:
    """(start, length, period) of each stretch of neighbouring places with one step."""
    order = np.lexsort((places, steps))
    places, steps = places[order], steps[order]
    breaks = np.flatnonzero((np.diff(places) != 1) | (np.diff(steps) != 0)) + 1
    first = np.insert(breaks, 0, 0)[:len(places)]
    last = np.append(breaks, len(places))[:len(first)] - 1
    return np.array([places[first], places[last] - places[first] + length + steps[first], steps[first]])


def _collapse(words: list[bytes], runs: np.ndarray) -> str:
    """The text without the words that stand after the first period of a run."""
    if len(runs):
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[:, 1] + runs[:, 3], 1)
        np.add.at(edges, runs[:, 1] + runs[:, 2], -1)
        words = compress(words, (np.cumsum(edges[:-1]) == 0).tolist())
    return b" ".join(words).decode("utf-8")


def _run_columns(ids: list, texts: list, least_words: int, least_repeats: int) -> tuple:
    split = [split_words(text) for text in texts]
    runs_of, kept = [], []
    for begin, end in text_portions(split):
        runs = periodic_runs(split[begin:end], least_words, least_repeats)
        bounds = np.searchsorted(runs[:, 0], np.arange(end - begin + 1))
        for words, low, high in zip(split[begin:end], bounds, bounds[1:]):
            runs_of.append([dict(zip(("start", "length", "period"), run)) for run in runs[low:high, 1:].tolist()])
            kept.append(_collapse(words, runs[low:high]))
    return ids, [len(words) for words in split], runs_of, kept


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 6,
              least_repeats: int = 4) -> DataFrame:
    """(id, n_words, runs, collapsed): the periodic runs of every text, and the text without their repeats.

    A run is a stretch of words in which every word equals the one ``period``
    words later, with the smallest such period; it cannot be extended. It has
    ``least_words`` words and ``least_repeats`` periods at least; a factor as long
    as the period must fit into it twice, so ``least_repeats`` is 3 or more. ``runs`` lists
    (start, length, period), counted in words from 0, by start, then period.
    ``collapsed`` keeps the first period of each run and the words outside,
    parted by one space. A null text has no words. Rows come back one for one,
    repeated and null ids included. Other columns of ``docs`` play no part.
    """
    if least_repeats < 3:
        raise ValueError("least_repeats must be 3 or more")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return map_columns(
        rows, partial(_run_columns, least_words=least_words, least_repeats=least_repeats),
        f"id {id_type}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string",
    ).withColumnRenamed("id", id_col)
