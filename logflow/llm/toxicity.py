"""Toxicity scores from compression lengths under two trained dictionaries.

One zstandard dictionary is trained on toxic text, the other on ordinary text.
A window of text that the toxic dictionary compresses both well and better
than the ordinary one is a hit. A window is one word, repeated, so that even a
short word leaves a measurable difference; new forms of a known stem still
match the dictionary. Windows are cached, so frequent ones are compressed once
per worker.

Toxic documents are mostly ordinary text. The toxic dictionary therefore
learns only from words that toxic rows use in many different contexts and
ordinary rows hardly use; passages copied between rows offer one context.

The hit thresholds and the step from hits to a score are calibrated on a
second part of the labelled rows.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import lru_cache, partial

import numpy as np
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.llm.texts import WorkerCache, map_columns

DICTIONARY_BYTES = {"toxic": 4096, "ordinary": 32768}
LEVEL = 19
REPEATS = 3
WORD = regex.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def _train(samples: list[str], size: int) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few to train on."""
    data = [sample.encode("utf-8") for sample in samples if sample]
    try:
        return zstandard.train_dictionary(size, data, k=60, d=6, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(data)[-size:] or b" " * 8


class WindowLengths:
    """Compression lengths of windows under both dictionaries."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self.compress = [self._compressor(toxic), self._compressor(ordinary)]
        self.cache = WorkerCache(partial(map, self.measure))

    @staticmethod
    def _compressor(dictionary: bytes):
        settings = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, source_size=64, dict_size=len(dictionary), format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            write_content_size=0, write_dict_id=0, write_checksum=0)
        data = zstandard.ZstdCompressionDict(dictionary)
        data.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(dict_data=data, compression_params=settings).compress

    def measure(self, word: str) -> tuple[int, int]:
        """(length with the toxic dictionary, bytes it saves over the ordinary one)."""
        window = ((" " + word) * REPEATS + " ").encode("utf-8")
        toxic, ordinary = (len(compress(window)) for compress in self.compress)
        return toxic, ordinary - toxic

    def of(self, words: list[str]) -> list[tuple[int, int]]:
        return list(map(self.cache.lookup(words), words))


def _features(hits: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(hits)), np.log1p(hits), np.log1p(words)])


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression with a small ridge, by Newton steps."""
    weights = np.zeros(x.shape[1])
    ridge = np.diag([1e-3] + [0.05] * (x.shape[1] - 1))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - ridge @ weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, slope)
    return weights


def fit(rows: list[tuple[str | None, int]]) -> dict | None:
    """A model from (text, toxic) rows: dictionaries, thresholds and weights.

    None when either label is missing: there is nothing to tell apart.
    """
    ordered = sorted(rows, key=lambda row: bool(row[1]))  # halves each label
    learn, calibrate = ordered[::2], ordered[1::2]
    if len({bool(label) for _, label in learn}) < 2 or len({bool(label) for _, label in calibrate}) < 2:
        return None
    contexts: dict[bool, set] = {True: set(), False: set()}
    texts: dict[bool, list] = {True: [], False: []}
    for text, label in learn:
        words = words_of(text)
        texts[bool(label)].append(words)
        contexts[bool(label)].update(zip(["", *words], words))
    toxic, ordinary = (Counter(word for _, word in contexts[label]) for label in (True, False))
    scale = len(texts[True]) / len(texts[False])
    least = max(3, 0.005 * len(texts[True]))
    marked = {w for w, n in toxic.items() if n >= least and n > 10 * scale * (ordinary[w] + 1)}
    samples = [" " + " ".join(w for w in words if w in marked) + " " for words in texts[True]]
    model = {"toxic": _train(samples, DICTIONARY_BYTES["toxic"]),
             "ordinary": _train([" " + " ".join(words) + " " for words in texts[False]],
                                DICTIONARY_BYTES["ordinary"])}

    lengths = WindowLengths(model["toxic"], model["ordinary"])
    measured = [np.array(lengths.of(words_of(text)), np.int64).reshape(-1, 2) for text, _ in calibrate]
    y = np.array([float(bool(label)) for _, label in calibrate])
    size = np.array([len(m) for m in measured])
    best = math.inf
    for longest in range(12, 20):
        for gain in range(1, 7):
            hits = np.array([np.count_nonzero((m[:, 0] <= longest) & (m[:, 1] >= gain)) for m in measured])
            x = _features(hits, size)
            weights = _logistic(x, y)
            loss = np.logaddexp(0, -(2 * y - 1) * (x @ weights)).mean()
            if weights[1] > 0 and loss < best:
                best = loss
                model |= {"longest": longest, "gain": gain, "weights": weights}
    return model if "weights" in model else None


@lru_cache(maxsize=2)
def _lengths(toxic: bytes, ordinary: bytes) -> WindowLengths:
    return WindowLengths(toxic, ordinary)


def _score_columns(ids: list, texts: list, model) -> tuple:
    if not model:
        return ids, [0] * len(ids), [0.0] * len(ids)
    lengths = _lengths(model["toxic"], model["ordinary"])
    hits, sizes = [], []
    for text in texts:
        words = words_of(text)
        hits.append(sum(toxic <= model["longest"] and gain >= model["gain"] for toxic, gain in lengths.of(words)))
        sizes.append(len(words))
    x = _features(np.array(hits), np.array(sizes))
    return ids, hits, 1 / (1 + np.exp(-np.clip(x @ model["weights"], -30, 30)))


def score_toxicity(docs: DataFrame, model: dict | None, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(id, hits, score): how likely each whole text is toxic, from 0 to 1.

    Only the text counts. A null text is scored as an empty one. Without a
    model every score is 0. Rows come back one for one, repeated and null ids
    included. Other columns of ``docs`` play no part.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return map_columns(rows, partial(_score_columns, model=model),
                       f"id {id_type}, hits long, score double").withColumnRenamed("id", id_col)
