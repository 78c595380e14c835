"""Exact token counts by looking up the length of every pre-token.

A byte-level vocabulary lists the pre-tokens that are frequent in text. Their
token counts form a table of fixed size that every task receives. Pre-tokens
outside it are encoded by the tokenizer library once per worker and then found
in the worker's cache. No pre-token is ever shuffled.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache, partial
from itertools import chain

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.llm.bpe import byte_characters, read_vocabulary
from logflow.llm.texts import WorkerCache, map_columns

# How byte-level vocabularies of this kind part a text before merging.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def _tokenizer(source: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per task
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(source)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _lengths(tokenizer, pre_tokens: list[str]) -> list[int]:
    return [len(e.ids) for e in tokenizer.encode_batch(pre_tokens, add_special_tokens=False)]


def frequent_lengths(source: str) -> dict[str, int]:
    """Token counts of the vocabulary's entries that are whole pre-tokens."""
    spec = json.loads(source)
    if spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"]:
        raise ValueError("not a plain byte-level vocabulary")
    byte_of = {character: b for b, character in enumerate(byte_characters())}
    entries = []
    for token in spec["model"]["vocab"]:
        text = bytes(byte_of[c] for c in token).decode("utf-8", "ignore")
        if PRE_TOKEN.fullmatch(text):
            entries.append(text)
    return dict(zip(entries, _lengths(_tokenizer(source), entries)))


class TokenCounter:
    def __init__(self, source: str, table: dict[str, int]):
        self.table = table
        specials = [token["content"] for token in json.loads(source)["added_tokens"]]
        self.specials = regex.compile("|".join(map(regex.escape, specials)) or r"(?!)")
        self.missed = WorkerCache(partial(_lengths, _tokenizer(source)))

    def count(self, texts: list[str]) -> list[int]:
        counts, missed = [], []
        for text in texts:
            # A special token inside a text is one token and parts what surrounds it.
            parts = self.specials.split(text)
            found = [self.table.get(p, p) for part in parts for p in PRE_TOKEN.findall(part)]
            missed.append([p for p in found if p.__class__ is str])
            counts.append(len(parts) - 1 + sum(n for n in found if n.__class__ is int))
        find = self.missed.lookup(list(chain.from_iterable(missed)))
        return [count + sum(map(find, rest)) for count, rest in zip(counts, missed)]


@lru_cache(maxsize=2)
def _counter(shared) -> TokenCounter:
    return TokenCounter(*shared.value)


def _count_columns(ids: list, texts: list, shared) -> tuple:
    texts = [text or "" for text in texts]
    return ids, [len(text.encode("utf-8")) for text in texts], _counter(shared).count(texts)


def count_tokens(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens): size of every whole text in UTF-8 bytes and in tokens.

    No begin, end or other token is added, and nothing is cut or padded. A
    null text counts as empty. Rows come back one for one, repeated and null
    ids included. Other columns of ``docs`` play no part.
    """
    source = read_vocabulary(vocabulary_path)
    # Bounded by the vocabulary, which has a fixed size whatever the corpus.
    shared = docs.sparkSession.sparkContext.broadcast((source, frequent_lengths(source)))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return map_columns(rows, partial(_count_columns, shared=shared),
                       f"id {id_type}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)
