"""Byte-pair encoding and decoding with a published vocabulary.

Merges of one word are found with a segment tree over the ranks of adjacent
symbol pairs. The root holds the lowest rank and, among equal ranks, the
leftmost position; a merge changes three leaves, each updated on its path to
the root, until no pair can merge. The trees of many words are rows of one
array and take each step together. Every distinct word is encoded once per
Python worker as long as its cache holds it.

Vocabulary files are JSON, of the kind that lower-cases texts, drops white
space and marks word ends with a suffix. Files that ask for other steps are
refused.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.llm.texts import WorkerCache, map_columns

NO_PAIR = np.iinfo(np.int64).max


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others take the code
    points from 256 on in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Vocabulary:
    """Splitting, merging and spelling rules read from a vocabulary file's JSON."""

    def __init__(self, source: str):
        spec = json.loads(source)
        model = spec["model"]
        steps = [step["type"] for step in (spec["normalizer"] or {}).get("normalizers", [])]
        splits = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        if (steps != ["NFC", "Replace", "Lowercase"] or len(splits) != 2 or spec["decoder"]
                or not model["end_of_word_suffix"] or model["unk_token"] or model["ignore_merges"]):
            raise ValueError("the vocabulary asks for text steps that are not supported")
        ids = model["vocab"]
        self.specials = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")")
        self.word_pattern = regex.compile(splits[0]["pattern"]["Regex"])
        suffix = model["end_of_word_suffix"]
        letters = byte_characters()
        self.inner = np.array([ids[c] for c in letters])
        self.final = np.array([ids[c + suffix] for c in letters])
        self.size = max(*ids.values(), *self.specials.values()) + 1
        self.tokens = [""] * self.size
        for token, number in (*ids.items(), *self.specials.items()):
            self.tokens[number] = token
        # Mergeable pairs as sorted numbers, with their rank and what they become.
        merges = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        pairs = np.array([ids[a] * self.size + ids[b] for a, b in merges])
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([ids[a + b] for a, b in merges])
        self.words = WorkerCache(self.encode_words)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols, NO_PAIR where they do not merge."""
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where((left >= 0) & (right >= 0) & (self.pairs[at] == wanted), self.ranks[at], NO_PAIR)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word as little-endian unsigned 32-bit integers."""
        raw = [word.encode("utf-8") for word in words]
        encoded: list[bytes] = [b""] * len(words)
        widths: dict[int, list[int]] = {}
        for i, symbols in enumerate(raw):
            if words[i] in self.specials:
                encoded[i] = np.uint32(self.specials[words[i]]).tobytes()
                continue
            widths.setdefault(max(2, 1 << (len(symbols) - 1).bit_length()), []).append(i)
        for width, members in widths.items():
            # Long words come in smaller groups, which bounds the trees' memory.
            step = max(1, (1 << 18) // width)
            for start in range(0, len(members), step):
                group = members[start:start + step]
                for i, ids in zip(group, self._merge([raw[i] for i in group], width)):
                    encoded[i] = ids
        return encoded

    def _merge(self, words: list[bytes], width: int) -> list[bytes]:
        """Merge words of at most ``width`` (a power of two) bytes to the end."""
        count = len(words)
        lengths = np.array([len(word) for word in words])
        filled = np.arange(width) < lengths[:, None]
        # A column beyond the end holds the missing neighbour of the last symbol.
        symbols = np.full((count, width + 1), -1)
        symbols[:, :width][filled] = self.inner[np.frombuffer(b"".join(words), np.uint8)]
        rows = np.arange(count)
        symbols[rows, lengths - 1] = self.final[[word[-1] for word in words]]
        after = np.tile(np.arange(1, width + 2), (count, 1))
        after[:, width] = width
        before = np.tile(np.arange(-1, width), (count, 1))

        tree = np.full((count, 2 * width), NO_PAIR)
        ranks = self.rank(symbols[:, :-1], symbols[:, 1:])
        # Rank first, then position: the smallest entry is the leftmost lowest rank.
        tree[:, width:] = np.where(ranks == NO_PAIR, NO_PAIR, ranks * width + np.arange(width))
        level = width
        while level > 1:
            level //= 2
            tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2],
                                                  tree[:, 2 * level + 1:4 * level:2])

        def update(rows: np.ndarray, at: np.ndarray, ranks: np.ndarray) -> None:
            node = at + width
            tree[rows, node] = np.where(ranks == NO_PAIR, NO_PAIR, ranks * width + at)
            for _ in range(width.bit_length() - 1):
                node = node >> 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

        while len(rows := rows[tree[rows, 1] != NO_PAIR]):
            best = tree[rows, 1]
            at = best % width
            gone = after[rows, at]
            following = after[rows, gone]
            symbols[rows, at] = self.merged[best // width]
            symbols[rows, gone] = -1
            after[rows, at] = following
            before[rows, following] = at
            update(rows, gone, np.full(len(rows), NO_PAIR))
            update(rows, at, self.rank(symbols[rows, at], symbols[rows, following]))
            first = at > 0
            left, here = rows[first], at[first]
            previous = before[left, here]
            update(left, previous, self.rank(symbols[left, previous], symbols[left, here]))
        return [ids[ids >= 0].astype("<u4").tobytes() for ids in symbols]

    def split(self, text: str) -> list[str]:
        """The words of a text, with special tokens as they stand."""
        words: list[str] = []
        for part in self.special_pattern.split(text):
            if part in self.specials:
                words.append(part)
            else:
                # Characters are lowered one by one: a final sigma is an ordinary one.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                words += self.word_pattern.findall(part)
        return words

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Each text's token ids."""
        split = [self.split(text) for text in texts]
        find = self.words.lookup(list(chain.from_iterable(split)))
        return [np.frombuffer(b"".join(map(find, words)), "<u4") for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' spellings, joined by spaces as this kind of file has them."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def _vocabulary(source: str) -> Vocabulary:
    return Vocabulary(source)


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def _encode_columns(ids: list, texts: list, source) -> tuple:
    return ids, _vocabulary(source.value).encode([text or "" for text in texts])


def _decode_columns(ids: list, tokens: list, source) -> tuple:
    vocabulary = _vocabulary(source.value)
    return ids, [vocabulary.decode(np.array(t or [], np.int64)) for t in tokens]


def _round_trip_columns(ids: list, texts: list, source) -> tuple:
    vocabulary = _vocabulary(source.value)
    counts, encoded, decoded = [], [], []
    for tokens in vocabulary.encode([text or "" for text in texts]):
        counts.append(len(tokens))
        encoded.append(hashlib.sha256(tokens.tobytes()).hexdigest())
        decoded.append(hashlib.sha256(vocabulary.decode(tokens).encode("utf-8")).hexdigest())
    return ids, counts, encoded, decoded


def _apply(df: DataFrame, id_col: str, value_col: str, vocabulary_path: str, function, schema: str) -> DataFrame:
    # The vocabulary has a fixed size of a few megabytes whatever the corpus.
    source = df.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    rows = df.select(F.col(id_col).alias("id"), F.col(value_col).alias("value"))
    id_type = rows.schema["id"].dataType.simpleString()
    return map_columns(rows, partial(function, source=source), f"id {id_type}, {schema}").withColumnRenamed("id", id_col)


def encode_texts(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, tokens): the token ids of every whole text, without added ones.

    A null text counts as empty and has no tokens. Rows come back one for one,
    repeated and null ids included. Other columns of ``docs`` play no part.
    """
    return _apply(docs, id_col, text_col, vocabulary_path, _encode_columns, "tokens array<int>")


def decode_tokens(rows: DataFrame, vocabulary_path: str, id_col: str = "doc_id",
                  tokens_col: str = "tokens") -> DataFrame:
    """(id, text): every row's tokens spelled out; null or no tokens give an empty text."""
    return _apply(rows, id_col, tokens_col, vocabulary_path, _decode_columns, "text string")


def round_trip_digests(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """(id, n_tokens, ids_sha256, decoded_sha256): both directions, as digests.

    For checking a corpus against another encoder without keeping its tokens.
    Nulls and repeated rows count as in ``encode_texts``.
    """
    return _apply(docs, id_col, text_col, vocabulary_path, _round_trip_columns,
                  "n_tokens long, ids_sha256 string, decoded_sha256 string")
