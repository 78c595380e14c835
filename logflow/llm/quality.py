"""Quality filter: plain rules first, then an isolation forest on their statistics.

An isolation forest cuts the space of rule statistics at random. Documents
that few cuts suffice to isolate are anomalous. Each tree draws its rows from
all labelled ones, and all labels together set how short an average path may
be before a document is dropped.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.llm.texts import WHITE_SPACE, map_columns

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

FEATURES = ["word_length", "symbol_rate", "line_rate", "repeat_rate"]
TREES = 100
SUBSAMPLE = 256
DEPTH = 8  # log2 of the subsample: deeper cuts no longer tell anomalies apart


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more, first occurrences included."""
    if len(words) < 4:
        return 0
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    first: dict[tuple, int] = {}
    covered = np.zeros(len(words) + 3, bool)
    for i, window in enumerate(windows):
        at = first.setdefault(window, i)
        if at != i:
            covered[at:at + 3] = covered[i:i + 3] = True
    return int(covered.sum())


def statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """(words, characters in words, symbols, repeated lines, repeated words) of a whole text."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    seen, repeated_lines = set(), 0
    for line in text.split("\n"):
        if line.strip(WHITE_SPACE):
            repeated_lines += line in seen
            seen.add(line)
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
            repeated_lines, repeated_words(words))


def base_failed(stats: np.ndarray) -> np.ndarray:
    return (stats[:, 0] < MIN_WORDS) | (100 * stats[:, 4] > MAX_REPEAT_PERCENT * stats[:, 0])


def _features(stats: np.ndarray) -> np.ndarray:
    """Characters, symbols, repeated lines and repeated words per word, in whole steps.

    Rates keep a text's length from making it anomalous. Steps keep the cuts
    from telling apart clean texts that differ a little.
    """
    words = np.maximum(stats[:, 0], 1)
    return np.column_stack([stats[:, 1] // words, 10 * stats[:, 2] // words, 10 * stats[:, 3] // words,
                            4 * stats[:, 4] // words])


class Forest:
    """Trees of random cuts, as arrays: node k has the children 2k+1 and 2k+2.

    ``rows`` says how many rows each line of ``x`` stands for.
    """

    def __init__(self, x: np.ndarray, rows: np.ndarray, seed: int = 7):
        random = np.random.default_rng(seed)
        nodes = 2 ** (DEPTH + 1) - 1
        self.feature = np.zeros((TREES, nodes), np.int64)
        self.cut = np.full((TREES, nodes), np.inf)
        self.length = np.zeros((TREES, nodes))
        ends = np.cumsum(rows)
        for tree in range(TREES):
            drawn = random.choice(ends[-1], min(SUBSAMPLE, ends[-1]), replace=False)
            self._grow(x[np.searchsorted(ends, drawn, side="right")], tree, 0, 0, random)

    def _grow(self, x: np.ndarray, tree: int, node: int, depth: int, random) -> None:
        low, high = (x.min(0), x.max(0)) if len(x) else (np.zeros(1), np.zeros(1))
        open_features = np.flatnonzero(high > low)
        if depth == DEPTH or not len(open_features):
            # A leaf stands for the path its rows would still take; every row
            # that reaches it walks left to the end of the arrays.
            rest = 2 * (np.log(len(x) - 1) + np.euler_gamma) - 2 * (len(x) - 1) / len(x) if len(x) > 1 else 0
            while True:
                self.length[tree, node] = depth + rest
                if 2 * node + 1 >= self.length.shape[1]:
                    return
                node = 2 * node + 1
        feature = random.choice(open_features)
        cut = random.uniform(low[feature], high[feature])
        self.feature[tree, node], self.cut[tree, node] = feature, cut
        right = x[:, feature] > cut
        self._grow(x[~right], tree, 2 * node + 1, depth + 1, random)
        self._grow(x[right], tree, 2 * node + 2, depth + 1, random)

    def path_lengths(self, x: np.ndarray) -> np.ndarray:
        """The average path of each row; short paths are anomalies."""
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for feature, cut, length in zip(self.feature, self.cut, self.length):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += length[node]
        return total / TREES


def _fit_profiles(x: np.ndarray, good: np.ndarray, rows: np.ndarray) -> dict | None:
    """A forest and its shortest acceptable path, from features that so many ``rows`` of a label share.

    The cut-off is the one that best divides the two labels. None when either
    label is missing.
    """
    if good.all() or not good.any():
        return None
    forest = Forest(x, rows)
    paths = forest.path_lengths(x)
    steps = np.unique(paths)
    cuts = np.append((steps[1:] + steps[:-1]) / 2, 0.0)

    def share_below(label: np.ndarray) -> np.ndarray:
        order = np.argsort(paths[label])
        below = np.append(0, np.cumsum(rows[label][order]))
        return below[np.searchsorted(paths[label][order], cuts)] / below[-1]

    return {"forest": forest, "shortest": float(cuts[int(np.argmax(share_below(~good) - share_below(good)))])}


def fit(rows: list[tuple[str | None, int]]) -> dict | None:
    """The model of a few (text, good) rows; only those that pass the base rules count."""
    stats = np.array([statistics(text) for text, _ in rows], np.int64).reshape(-1, 5)
    passed = ~base_failed(stats)
    good = np.array([bool(label) for _, label in rows], bool)[passed]
    return _fit_profiles(_features(stats)[passed], good, np.ones(len(good), np.int64))


def _feature_columns(ids: list, texts: list) -> tuple:
    stats = np.array([statistics(text) for text in texts], np.int64)
    return ids, ~base_failed(stats), *_features(stats).T


def labelled_profiles(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "quality") -> DataFrame:
    """(features, good, rows): how many labelled texts that pass the base rules have the same features and label."""
    id_type = docs.schema[id_col].dataType.simpleString()
    features = map_columns(docs.select(id_col, text_col), _feature_columns,
                           f"id {id_type}, passed boolean, " + ", ".join(f"{name} long" for name in FEATURES))
    known = labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("boolean").alias("good"))
    return features.where("passed").join(known, "id").groupBy(*FEATURES, "good").agg(F.count("*").alias("rows"))


def learn(docs: DataFrame, labels: DataFrame, **columns: str) -> dict | None:
    """The model of all labelled texts, whose features are few as they go in whole steps."""
    profiles = labelled_profiles(docs, labels, **columns).toPandas().sort_values([*FEATURES, "good"])
    return _fit_profiles(profiles[FEATURES].to_numpy(np.int64), profiles["good"].to_numpy(bool),
                         profiles["rows"].to_numpy(np.int64))


def _judge_columns(ids: list, texts: list, model) -> tuple:
    stats = np.array([statistics(text) for text in texts], np.int64)
    failed = base_failed(stats)
    paths = model["forest"].path_lengths(_features(stats)) if model else np.full(len(ids), np.inf)
    kept = ~failed & (paths >= model["shortest"] if model else True)
    return ids, *stats.T, failed, paths, kept


def judge_quality(docs: DataFrame, model: dict | None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """(id, five statistics, base_failed, path_length, kept) of every whole text.

    Null texts have no words and fail the base rules. Without a model the base
    rules alone decide. Rows come back one for one, repeated and null ids
    included. Other columns of ``docs`` play no part.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return map_columns(
        rows, partial(_judge_columns, model=model),
        f"id {id_type}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, path_length double, kept boolean").withColumnRenamed("id", id_col)
