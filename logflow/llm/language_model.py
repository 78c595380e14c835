"""Log-probabilities of texts under a log-bilinear language model.

Every word belongs to a class: the most frequent words are a class each, all others
share classes by their last two bytes. A word's probability is that of its class after
the words before it, times its smoothed share among the words of that class.

The model of classes is log-bilinear. The vectors of the last words, each weighted by
its distance, add up to a prediction, and a class is the likelier the larger the
product of its own vector with the prediction. It is trained by noise-contrastive
estimation: true classes are told from drawn ones, which needs no sum over all
classes. Scores are normalised by that sum.

Training passes over all texts to learn from once, in ``ROUNDS`` parts. In each round
every task starts from the same weights, learns from its own texts, and the weights
of all tasks are averaged.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from itertools import compress, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logflow.llm.texts import map_columns, share_package, text_portions
from logflow.session import checkpoint_root

FREQUENT_WORDS = 256  # with a class each
ENDINGS = 256  # classes of all other words
DIMENSIONS = 16
WORDS_BEFORE = 4
NOISE = 64
MINIBATCH = 1024
STEP = 0.1
ROUNDS = 4
SMOOTHING = 0.1
HIGHEST_SCORE = 80  # a larger exponent could leave the range of a float

# Counts of words with at least this share of all tokens go to every worker: half a
# million words at most. The others, none of which is frequent, are joined.
COMMON_SHARE = 1 / (1 << 19)

# The end of a text is a token like a word, written as an empty one.
END = b""

# Longer words (in bytes) are replaced by a digest, so that no token is large.
LONGEST_WORD = 64


def _short(word: bytes) -> bytes:
    return word if len(word) <= LONGEST_WORD else sha256(word).hexdigest().encode() + word[-2:]


def tokens_of(text: str | None) -> list[bytes]:
    """Words parted by ASCII white space, with A-Z in lower case, then the end."""
    words = (text or "").encode("utf-8").lower().split()
    if max(map(len, words), default=0) > LONGEST_WORD:
        words = list(map(_short, words))
    words.append(END)
    return words


class Vocabulary:
    """Classes and counts of common words, and the classes of all others."""

    def __init__(self, words: list[bytes], counts: list[int], ending_tokens: np.ndarray):
        order = sorted(range(len(words)), key=lambda i: (-counts[i], words[i]))
        self.index = {words[i]: place for place, i in enumerate(order)}
        self.single = min(FREQUENT_WORDS, len(words))
        self.log_counts = np.log10(np.array([counts[i] for i in order] + [1]) + SMOOTHING)
        self.classes = np.array([self._class(place, words[i]) for place, i in enumerate(order)] + [0], np.int16)
        tokens = np.concatenate([[counts[i] for i in order[:self.single]], ending_tokens])
        self.shares = (tokens + SMOOTHING) / (tokens + SMOOTHING).sum()

    def _class(self, place: int, word: bytes) -> int:
        return place if place < self.single else self.single + crc32(word[-2:]) % ENDINGS

    def look_up(self, tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Each token's place among the common words (-1: none) and its class."""
        places = np.fromiter(map(self.index.get, tokens, repeat(-1)), np.int32, len(tokens))
        classes, rare = self.classes[places], places < 0
        endings = [token[-2:] for token in compress(tokens, rare.tolist())]
        class_of = {ending: self.single + crc32(ending) % ENDINGS for ending in set(endings)}
        classes[rare] = np.fromiter(map(class_of.get, endings), np.int16, len(endings))
        return places, classes

    def contexts(self, classes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The classes 1, 2, ... tokens before each; before a text stands an end."""
        before = np.full((WORDS_BEFORE, len(classes)), self.look_up([END])[1][0], np.int16)
        place = np.arange(len(classes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        for distance, row in enumerate(before, start=1):
            inside = np.flatnonzero(place >= distance)
            row[inside] = classes[inside - distance]
        return before


class LogBilinear:
    """The weights, with the sums of squared gradients that set the step of each row."""

    def __init__(self, shares: np.ndarray):
        start = np.random.default_rng(1)
        size = len(shares)
        self.context = start.normal(0, 0.1, (size, DIMENSIONS)).astype(np.float32)
        self.target = start.normal(0, 0.1, (size, DIMENSIONS)).astype(np.float32)
        self.bias = np.log(shares).astype(np.float32)[:, None]
        self.distance = np.full((WORDS_BEFORE, DIMENSIONS), WORDS_BEFORE ** -0.5, np.float32)
        self.squares = [np.full((len(w), 1), 1e-4, np.float32) for w in self.weights()]

    def weights(self) -> list[np.ndarray]:
        return [self.context, self.target, self.bias, self.distance]

    def flat(self) -> np.ndarray:
        return np.concatenate([part.ravel() for part in self.weights() + self.squares])

    def load(self, flat: np.ndarray) -> LogBilinear:
        for part in self.weights() + self.squares:
            part[:], flat = flat[:part.size].reshape(part.shape), flat[part.size:]
        return self

    def predict(self, before: np.ndarray) -> np.ndarray:
        weighted = self.context * self.distance[:, None]
        return sum(vectors.take(classes, axis=0) for vectors, classes in zip(weighted, before))

    def log_shares(self, classes: np.ndarray, before: np.ndarray, at_once: int = 256) -> np.ndarray:
        """The natural log-probability of each class after those before it."""
        result, every = np.empty(len(classes)), np.ones(len(self.target), np.float32)
        room = np.empty((at_once, len(self.target)), np.float32)
        reach = np.sqrt((self.target ** 2).sum(axis=1).max())
        for begin in range(0, len(classes), at_once):
            part = slice(begin, begin + at_once)
            given, own = self.predict(before[:, part]), classes[part]
            # No score is above this, so lowering all by what exceeds the limit keeps exponentials in range.
            highest = np.sqrt((given ** 2).sum(axis=1).max()) * reach + self.bias.max()
            lowered = self.bias - max(highest - HIGHEST_SCORE, 0)
            scores = np.matmul(np.column_stack([given, np.ones(len(own), np.float32)]),
                               np.column_stack([self.target, lowered]).T, out=room[:len(own)])
            true = scores[np.arange(len(own)), own]
            result[part] = true - np.log(np.exp(scores, out=scores) @ every)
        return result

    def learn(self, classes: np.ndarray, before: np.ndarray, shares: np.ndarray, draw: np.random.Generator) -> None:
        """One step of noise-contrastive estimation over a minibatch, which shares its noise."""
        noise = np.searchsorted(np.cumsum(shares), draw.random(NOISE)).clip(0, len(shares) - 1).astype(np.int16)
        offset = self.bias[:, 0] - np.log(NOISE * shares).astype(np.float32)
        given, own, drawn = self.predict(before), self.target.take(classes, axis=0), self.target[noise]
        true = np.einsum("ij,ij->i", given, own) + offset[classes]
        up = 1 / (1 + np.exp(true.clip(-20, 20)))
        down = -1 / (1 + np.exp(-(given @ drawn.T + offset[noise]).clip(-20, 20)))
        back = up[:, None] * own + down @ drawn

        size = len(shares)
        target = _summed(classes, given * up[:, None], size) + _summed(noise, down.T @ given, size)
        bias = np.bincount(classes, up, size) + np.bincount(noise, down.sum(axis=0), size)
        sums = np.array([_summed(distant, back, size) for distant in before])
        slopes = [(sums * self.distance[:, None]).sum(axis=0), target, bias[:, None], (sums * self.context).sum(axis=1)]
        for weight, squares, slope in zip(self.weights(), self.squares, slopes):
            slope = (slope / len(classes)).astype(np.float32)
            squares += (slope * slope).mean(axis=1, keepdims=True)
            weight += STEP * slope / np.sqrt(squares)


def _summed(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Adds up the values of equal rows."""
    counts = np.bincount(rows, minlength=size)
    present = np.flatnonzero(counts)
    total = np.zeros((size, values.shape[1]), np.float32)
    ordered = values.take(np.argsort(rows, kind="stable"), axis=0)
    total[present] = np.add.reduceat(ordered, (np.cumsum(counts) - counts)[present], axis=0)
    return total


def _count_columns(texts: list) -> tuple:
    counts = Counter(token for text in texts for token in tokens_of(text))
    return list(counts), list(counts.values())


def _train(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The weights after learning from one task's texts, with the number of tokens behind them."""
    model, draw, learnt = LogBilinear(vocabulary.shares).load(weights), np.random.default_rng(2), 0
    for batch in batches:
        split = [tokens_of(text) for text in batch.column(0).to_pylist()]
        for begin, end in text_portions(split):
            sizes = np.array([len(tokens) for tokens in split[begin:end]])
            _, classes = vocabulary.look_up([token for tokens in split[begin:end] for token in tokens])
            before = vocabulary.contexts(classes, sizes)
            order = draw.permutation(len(classes))
            mixed, mixed_before = classes[order], before[:, order]
            for first in range(0, len(order), MINIBATCH):
                part = slice(first, first + MINIBATCH)
                model.learn(mixed[part], mixed_before[:, part], vocabulary.shares, draw)
            learnt += len(classes)
    if learnt:
        flat = model.flat().astype(float)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat),
                                          pa.array(np.full(len(flat), learnt))], ["place", "value", "tokens"])


def train(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """The weights of a model that has learnt from every row of the single column ``texts``."""
    share_package(texts.sparkSession)
    weights = LogBilinear(vocabulary.shares).flat()
    column = texts.columns[0]
    for number in range(ROUNDS):
        part = texts.where(F.pmod(F.xxhash64(column), F.lit(ROUNDS)) == number)
        learnt = part.mapInArrow(partial(_train, vocabulary=vocabulary, weights=weights),
                                 "place long, value double, tokens long")
        mean = F.sum(F.col("value") * F.col("tokens")) / F.sum("tokens")
        rows = learnt.groupBy("place").agg(mean.alias("value")).toPandas()
        if len(rows):
            weights = rows.sort_values("place")["value"].to_numpy(np.float32)
    return weights


def _score_columns(rows: list, ids: list, learnt: list, texts: list, vocabulary: Vocabulary,
                   weights: np.ndarray, class_sizes: np.ndarray) -> tuple:
    """Per text: tokens, common ones, log-counts, class scores and the rare tokens."""
    model = LogBilinear(vocabulary.shares).load(weights)
    split = [tokens_of(text) for text in texts]
    columns: tuple = ([], [], [], [], [])
    for begin, end in text_portions(split):
        sizes = np.array([len(tokens) for tokens in split[begin:end]])
        starts = np.cumsum(sizes) - sizes
        tokens = [token for tokens in split[begin:end] for token in tokens]
        places, classes = vocabulary.look_up(tokens)
        common = places >= 0
        counts = np.where(common, vocabulary.log_counts[places], 0)
        shares = model.log_shares(classes, vocabulary.contexts(classes, sizes)) / math.log(10)
        # A frequent word is its whole class; of others the share within the class counts too.
        shares += np.where(classes < vocabulary.single, 0, counts) - class_sizes[classes]
        rare = (~common).tolist()
        columns[0].extend(sizes.tolist())
        for column, values in zip(columns[1:], (common.astype(np.int64), counts, shares)):
            column.extend(np.add.reduceat(values, starts).tolist())
        columns[4].extend(list(compress(tokens[a:a + n], rare[a:a + n])) for a, n in zip(starts, sizes))
    return rows, ids, learnt, *columns


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, learnt, n_tokens, n_known, train_tokens, base_score, score): one row per text.

    The texts for which the condition ``learn`` holds are learnt from. ``score`` is
    the model's log10-probability of the whole text; ``base_score`` that of its words
    by their smoothed frequency alone, ``log10((c + 0.1) / (N + 0.1 * (V + 1)))`` summed,
    with c the token's count among the ``train_tokens`` (N) learnt ones and V the number
    of distinct ones. ``n_known`` tokens were seen in learning. A null text is an empty
    one: just an end. Rows come back one for one, repeated and null ids included. With
    nothing to learn from, all counts are 0 and both scores are the base's.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                       F.col(text_col).alias("text"), F.coalesce(learn, F.lit(False)).alias("learnt"))
    to_learn = rows.where("learnt").select(F.coalesce("text", F.lit("")).alias("text"))
    counts = (map_columns(to_learn, _count_columns, "word binary, n long")
              .groupBy("word").agg(F.sum("n").alias("n")).checkpoint())
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    common = counts.where(F.col("n") >= COMMON_SHARE * total).toPandas()
    common = common.sort_values(["n", "word"], ascending=[False, True])
    single = [bytes(word) for word in common["word"][:FREQUENT_WORDS]]
    ending = (F.crc32(F.substring("word", -2, 2)) % ENDINGS).alias("ending")
    others = (counts.where(~F.col("word").isin(single)) if single else counts).groupBy(ending).agg(
        F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    tokens, words = np.zeros((2, ENDINGS))
    for row in others:
        tokens[row["ending"]], words[row["ending"]] = row["n"], row["words"]
    vocabulary = Vocabulary([bytes(word) for word in common["word"]], common["n"].tolist(), tokens)
    class_sizes = np.concatenate([np.zeros(len(single)), np.log10(tokens + SMOOTHING * (words + 1))])

    weights = train(to_learn, vocabulary)
    id_type = rows.schema["id"].dataType.simpleString()
    scored = map_columns(rows.select("row", "id", "learnt", "text"), partial(
        _score_columns, vocabulary=vocabulary, weights=weights, class_sizes=class_sizes),
        f"row long, id {id_type}, learnt boolean, n_tokens long, n_common long, counts double, shares double, "
        "rare array<binary>").checkpoint()
    known = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word")
             .groupBy("row").agg(F.sum(F.log10(F.col("n") + SMOOTHING)).alias("log_counts"), F.count("*").alias("n_rare")))
    n_rare, n_unknown = F.coalesce("n_rare", F.lit(0)), F.size("rare") - F.coalesce("n_rare", F.lit(0))
    joined = F.coalesce("log_counts", F.lit(0.0)) + n_unknown * math.log10(SMOOTHING)
    base = F.col("counts") + joined - F.col("n_tokens") * math.log10(total + SMOOTHING * (distinct + 1))
    return scored.join(known, "row", "left").select(
        F.col("id").alias(id_col), "learnt", "n_tokens", (F.col("n_common") + n_rare).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"),
        (F.col("shares") + joined if total else base).alias("score"))
