"""Removal of passages that repeat across a corpus, by runs of sentences.

For every sentence, the shortest runs of several sentences with enough words
that start and that end there are hashed. A run that occurs more than once
keeps its first place, in order of document id and position; sentences covered
by any later occurrence go. Runs overlap, so a repeated passage is covered from
its first sentence to its last.

Runs are hashed once and meet in one shuffle, as hashes and positions. Of a run
that a batch of documents holds several times, only the first place is sent to
where its hash belongs; the others are known to be repeats. So a run that a large
part of the corpus shares does not gather in one task.
"""

from __future__ import annotations

import re
from functools import lru_cache, partial

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logflow.llm.texts import map_columns

MIN_SENTENCES = 2
MIN_WORDS = 20
# A longer sentence counts as several. It is cut after certain words, about one
# in so many, so that the cuts fall alike wherever in it a passage starts.
SENTENCE_WORDS = 20
WORDS_PER_CUT = 16

# Unicode's white space. The \s of re also takes the separators \x1c to \x1f.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SENTENCE = re.compile(rf"[^.!?\n]*+[.!?\n]++[{SPACE}]*+|[^.!?\n]++")
WORD = re.compile(rf"[{SPACE}]*+[^{SPACE}]++[{SPACE}]*+")

# Odd numbers whose powers weigh the sentences of a run by their place in it.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


@lru_cache(maxsize=100_000)
def cut_after(word: str) -> bool:
    return xxhash.xxh3_64_intdigest(word.lower().encode("utf-8", "surrogatepass")) % WORDS_PER_CUT == 0


def sentences(text: str | None) -> list[str]:
    """Pieces that join to the whole text, each a sentence or a part of a long one."""
    pieces = []
    for sentence in SENTENCE.findall(text or ""):
        words = sentence.split()
        if len(words) <= SENTENCE_WORDS:
            pieces.append(sentence)
            continue
        spaced = WORD.findall(sentence)
        cuts = [0, *(i for i, word in enumerate(spaced, 1) if cut_after(word.strip())), len(spaced)]
        pieces += ["".join(spaced[a:b]) for a, b in zip(cuts, cuts[1:]) if a < b]
    return pieces


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base % 2**64, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def run_hashes(pieces: list[str]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """(start, end, two hashes) of the shortest runs that start or end at each sentence with words."""
    words = [piece.lower().split() for piece in pieces]
    spoken = np.array([i for i, w in enumerate(words) if w], np.int64)
    ends = np.cumsum([len(words[i]) for i in spoken])
    before = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
    places = np.arange(len(spoken))
    # A long sentence without a cut is a run by itself.
    further = np.where(ends - before > SENTENCE_WORDS, 0, MIN_SENTENCES - 1)
    last = np.maximum(np.searchsorted(ends, before + MIN_WORDS), places + further)
    first = np.minimum(np.searchsorted(before, ends - MIN_WORDS, "right") - 1, places - further)
    # A run that is the shortest from both of its ends counts once.
    starting, ending = last < len(spoken), (first >= 0) & (last[first] != places)
    first, last = (np.concatenate(ends) for ends in ((places[starting], first[ending]), (last[starting], places[ending])))
    own = np.fromiter((xxhash.xxh3_64_intdigest(" ".join(words[i]).encode("utf-8", "surrogatepass"))
                       for i in spoken), np.uint64, len(spoken))
    hashes = []
    for base in BASES:
        # Differences of prefix sums, moved back to the run's own start.
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(own * _powers(base, len(own)), dtype=np.uint64)])
        back = _powers(pow(base, -1, 2**64), len(own))
        hashes.append(((sums[last + 1] - sums[first]) * back[first]).view(np.int64))
    return spoken[first], spoken[last], hashes


def _repeats(ids: np.ndarray, start: np.ndarray, h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
    """Whether each run also stands at an earlier place among the given ones."""
    order = np.lexsort((start, ids, h2, h1))
    ids, start, h1, h2 = (column[order] for column in (ids, start, h1, h2))
    new = np.ones(len(order), bool)
    new[1:] = (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    repeats = np.empty(len(order), bool)
    repeats[order] = (ids != ids[first]) | (start != start[first])
    return repeats


def _run_columns(ids: list, texts: list) -> tuple:
    """Id, place, length and hashes of runs; repeats within the batch have their id and null as hashes."""
    runs = []
    for doc_id, text in zip(ids, texts):
        start, end, (h1, h2) = run_hashes(sentences(text))
        # Lengths are alike from run to run, so they take less room in the shuffle than ends.
        runs.append([np.full(len(start), doc_id), start, end - start, h1, h2])
    ids, start, length, h1, h2 = (np.concatenate(column) for column in zip(*runs))
    repeats = _repeats(ids, start, h1, h2)
    return ids, start, length, np.where(repeats, ids, h1), np.ma.masked_array(h2, repeats)


def _cut_columns(ids: list, texts: list, covered: list) -> tuple:
    counts, removed, kept = [], [], []
    for text, ranges in zip(texts, covered):
        pieces = sentences(text)
        gone = {i for r in ranges or () for i in range(r["start"], r["end"] + 1)}
        counts.append(len(pieces))
        removed.append(len(gone))
        kept.append("".join(piece for i, piece in enumerate(pieces) if i not in gone))
    return ids, counts, removed, kept


def cut_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_sentences, n_removed, text): every document with what remains of its text.

    Sentences are compared with letters in lower case and white space joined.
    Null texts come back empty. Ids are integers; rows without one keep their
    text and are not compared. Repeated rows of one id are one document, so
    they do not repeat each other, and each comes back. Other columns of
    ``docs`` play no part.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    runs = map_columns(docs.where("id is not null"), _run_columns, "id long, start int, length int, h1 long, h2 long")
    place = F.rank().over(Window.partitionBy("h1", "h2").orderBy("id", "start"))
    covered = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    later = (runs.withColumn("place", place).where("h2 is null or place > 1")
             .groupBy("id").agg(F.collect_set(covered).alias("covered")))
    cut = map_columns(docs.join(later, "id", "left"), partial(_cut_columns),
                      "id long, n_sentences long, n_removed long, text string")
    return cut.withColumnRenamed("id", id_col)
