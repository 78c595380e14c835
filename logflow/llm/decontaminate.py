"""Benchmark passages inside a corpus, verbatim or paraphrased, by latent semantic retrieval.

1. One pass counts in how many documents each benchmark word occurs. The
   rarest words of every item form the vocabulary.
2. Documents are read as overlapping passages, weighted by inverse document
   frequency. A randomised range finder for their singular vectors takes one
   more pass over all documents: every partition adds up its share of a small
   matrix.
3. In a third pass, passages and items meet in the latent space. Where their
   cosine is high, the longest common subsequence of words decides; a looser
   match counts when the item's answer is there as well.

Nothing of the corpus is shuffled, and the driver only sees matrices whose
size follows from the block of items. Larger benchmarks go in several blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.llm.texts import map_columns, share_package

ITEMS_PER_BLOCK = 5000
RARE_WORDS = 12
DIMENSIONS = 128
PAIRS_AT_ONCE = 32_768  # bounds the memory of a product
COSINES_AT_ONCE = 1 << 22
PASSAGE_STEP = 16  # words; passages are twice as long and overlap by half
MIN_COSINE = 0.3
# Share of an item's words that must occur in order: alone, or with its answer.
MIN_COMMON = 0.75
MIN_COMMON_WITH_ANSWER = 0.6
MIN_ANSWER = 0.8

# ASCII letters in lower case; other ASCII characters but digits part words.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLD).split()


def common_length(a: list, b: list) -> int:
    """Length of the longest common subsequence, one bit per word of ``a``."""
    places: dict = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b:
        match = row & places.get(word, 0)
        row = (row + match | row - match) & full
    return len(a) - row.bit_count()


def _sum_over(df: DataFrame, add: Callable[[np.ndarray, list], None], shape: tuple) -> np.ndarray:
    """Let every partition add its texts into an array, and sum the arrays in a tree."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            add(total, batch.column(0).to_pylist())
        yield pa.RecordBatch.from_pydict({"total": pa.array([total.tobytes()], pa.binary())})

    share_package(df.sparkSession)
    parts = df.mapInArrow(run, "total binary").rdd.map(lambda row: np.frombuffer(row.total).reshape(shape))
    return parts.treeReduce(np.add) if parts.getNumPartitions() else np.zeros(shape)


def _count_documents(total: np.ndarray, texts: list, index) -> None:
    """Add one per document and known word, and the number of documents at the end."""
    known = index.value
    for text in texts:
        found = known.keys() & set(words_of(text))
        total[[known[word] for word in found]] += 1
    total[-1] += len(texts)


def _passages(texts: list, index: dict) -> tuple[list, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' words, and per known word of a passage: text, passage and word number."""
    words = [words_of(text) for text in texts]
    sizes = np.array([len(w) for w in words])
    terms = np.fromiter(map(index.get, chain.from_iterable(words), repeat(-1)), np.int64, sizes.sum())
    hits = np.flatnonzero(terms >= 0)
    text = np.repeat(np.arange(len(texts)), sizes)[hits]
    step = (hits - (np.cumsum(sizes) - sizes)[text]) // PASSAGE_STEP
    # Each word lies in the passage that starts in its step and in the one
    # before. Passages are numbered through, with room for every text's steps.
    room = int(sizes.max(initial=0)) // PASSAGE_STEP + 1
    passage = text * room + step
    passages, terms = np.divmod(np.unique(np.concatenate(
        [passage * len(index) + terms[hits], ((passage - 1) * len(index) + terms[hits])[step > 0]])), len(index))
    return words, passages // room, passages % room, terms


def _starts(text: np.ndarray, step: np.ndarray) -> np.ndarray:
    """The first row of each passage."""
    return np.flatnonzero(np.diff(text, prepend=-1) | np.diff(step, prepend=-1))


def _project(starts: np.ndarray, terms: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Each passage's vector, the sum over its words."""
    sizes = np.diff(starts, append=len(terms))
    vectors = basis[terms[starts]]
    for k in range(1, sizes.max()):
        longer = np.flatnonzero(sizes > k)
        vectors[longer] += basis[terms[starts[longer] + k]]
    return vectors


def _shared_passages(starts: np.ndarray, terms: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, word, passages that hold both), ordered by the first word; a word pairs with itself too."""
    ends = np.repeat(np.append(starts[1:], len(terms)), np.diff(starts, append=len(terms)))
    rows, pairs = np.arange(len(terms)), []
    while len(rows):
        pairs.append(terms[rows] * size + terms[rows + len(pairs)])
        rows = rows[rows + len(pairs) < ends[rows]]
    pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
    one, other = np.divmod(pairs, size)
    mirrored = one != other
    one, other, counts = (np.concatenate([a, b[mirrored]]) for a, b in ((one, other), (other, one), (counts, counts)))
    order = np.argsort(one, kind="stable")
    return one[order], other[order], counts[order]


def _add_products(total: np.ndarray, texts: list, shared) -> None:
    """Add the passages' share of (A'A) times a random matrix.

    A'A holds in how many passages two words meet. Pairs of words recur, so
    they are counted before anything is multiplied.
    """
    index, weights, random = shared.value
    _, text, step, terms = _passages(texts, index)
    if len(terms):
        pairs = _shared_passages(_starts(text, step), terms, len(index))
        for at in range(0, len(pairs[0]), PAIRS_AT_ONCE):
            one, other, counts = (column[at:at + PAIRS_AT_ONCE] for column in pairs)
            new = np.flatnonzero(np.diff(one, prepend=-1))
            products = random[other] * (counts * weights[one] * weights[other])[:, None]
            total[one[new]] += np.add.reduceat(products, new, axis=0)


def _match(item: dict, words: list, step: int) -> float:
    """The share of an item's words found in order around a passage, 0 if it does not count."""
    size = len(item["words"])
    region = words[max(step * PASSAGE_STEP - size, 0):(step + 2) * PASSAGE_STEP + size]
    # Words that occur at all bound those that occur in order.
    if len(item["words"]) * MIN_COMMON_WITH_ANSWER > sum(map(set(region).__contains__, item["words"])):
        return 0.0
    share = common_length(item["words"], region) / size
    if share >= MIN_COMMON:
        return share
    answer = item["answer"]
    if share >= MIN_COMMON_WITH_ANSWER and common_length(answer, region) >= MIN_ANSWER * len(answer):
        return share
    return 0.0


def _close_pairs(vectors: np.ndarray, item_vectors: np.ndarray) -> Iterator[tuple[int, int]]:
    """Passages and items whose vectors are near each other, found in slices of bounded size."""
    step = max(1, COSINES_AT_ONCE // len(item_vectors))
    for begin in range(0, len(vectors), step):
        for passage, number in np.argwhere(vectors[begin:begin + step] @ item_vectors.T >= MIN_COSINE):
            yield begin + passage, number


def _search_columns(ids: list, texts: list, shared) -> tuple:
    index, basis, items, item_vectors = shared.value
    words, text, step, terms = _passages(texts, index)
    found: dict[tuple, list] = {}
    if len(terms):
        new = _starts(text, step)
        vectors = _project(new, terms, basis)
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
        for passage, number in _close_pairs(vectors, item_vectors):
            at, item = text[new[passage]], items[number]
            share = _match(item, words[at], step[new[passage]])
            if share:
                key = (at, number)
                found[key] = max(found.get(key, [0.0, 0.0]), [share, float(vectors[passage] @ item_vectors[number])])
    keys = list(found)
    return ([ids[at] for at, _ in keys], [items[n]["id"] for _, n in keys],
            [found[key][0] for key in keys], [found[key][1] for key in keys])


def _items(rows, answers: bool) -> list[dict]:
    items = []
    for row in rows:
        words = words_of(row.text)
        if words:
            # Without an answer of its own, an item's last sentence stands for it.
            sentences = [s for s in (row.text or "").replace("\n", ". ").split(". ") if words_of(s)]
            answer = words_of(row.answer) if answers else []
            items.append({"id": row.id, "words": words, "answer": answer or words_of(sentences[-1])})
    return items


def _items_times(matrix: np.ndarray, item: np.ndarray, word: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The items' weighted words, given as (item, word) entries, times a matrix with a line per word."""
    total = np.zeros((item[-1] + 1, matrix.shape[1]))
    np.add.at(total, item, weight * matrix[word])
    return total


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            item_id_col: str = "item_id", item_text_col: str = "text",
                            answer_col: str | None = None) -> DataFrame:
    """(id, item id, common_share, cosine): one row per document row and item found in it.

    ``common_share`` is the part of the item's words that the document has in
    order. Null and empty texts or items match nothing; an empty benchmark
    gives no rows. Repeated rows are reported for each copy, and rows without
    an id with a null one. Other columns of both tables play no part.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    benchmark = benchmark.select(F.col(item_id_col).alias("id"), F.col(item_text_col).alias("text"),
                                 *([F.col(answer_col).alias("answer")] if answer_col else []))
    types = [df.schema["id"].dataType.simpleString() for df in (docs, benchmark)]
    schema = f"id {types[0]}, item {types[1]}, common_share double, cosine double"
    result = spark.createDataFrame([], schema)
    rows = benchmark.toLocalIterator()
    while block := list(islice(rows, ITEMS_PER_BLOCK)):
        items = _items(block, answer_col is not None)
        if not items:
            continue
        texts = docs.select("text")
        known = {word: i for i, word in enumerate(sorted({w for item in items for w in item["words"]}))}
        counts = _sum_over(texts, partial(_count_documents, index=spark.sparkContext.broadcast(known)),
                           (len(known) + 1,))
        rarest = [sorted(set(item["words"]), key=lambda w: (counts[known[w]], w))[:RARE_WORDS] for item in items]
        index = {word: i for i, word in enumerate(sorted(set(chain.from_iterable(rarest))))}
        weights = np.log((counts[-1] + 2) / (np.array([counts[known[word]] for word in index]) + 1))
        weights = weights.astype(np.float32)
        random = np.random.default_rng(0).standard_normal((len(index), min(DIMENSIONS, len(index))), np.float32)
        products = _sum_over(texts, partial(_add_products, shared=spark.sparkContext.broadcast((index, weights, random))),
                             random.shape).copy()
        # The items' own vectors belong to the space even if the corpus lacks them.
        item = np.repeat(np.arange(len(items)), [len(item_words) for item_words in rarest])
        word = np.array([index[word] for item_words in rarest for word in item_words])
        weight = weights[word, None].astype(float)
        np.add.at(products, word, weight * _items_times(random, item, word, weight)[item])
        basis, _ = np.linalg.qr(products)
        vectors = _items_times(basis, item, word, weight)
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
        shared = spark.sparkContext.broadcast(
            (index, (basis * weights[:, None]).astype(np.float32), items, vectors.astype(np.float32)))
        result = result.union(map_columns(docs, partial(_search_columns, shared=shared), schema))
    return result.withColumnsRenamed({"id": id_col, "item": item_id_col})
