"""Near-duplicate documents by word-shingle similarity.

1. Every text becomes a set of hashed word shingles and a sketch of it. The
   sketch is filled in rounds: each shingle throws a value into one hashed
   bin, the smallest value stays, and rounds go on until no bin is empty. The
   last rounds aim all shingles at one bin each, so every bin fills whatever
   the size of the set, and most texts need a single round.
2. Texts with equal sets are collapsed to the smallest id at once.
3. Runs of bins (bands) that agree make texts candidates. Within a band value
   each text is first compared with the most central one only, so a group of
   any size costs one comparison per member. Where this leaves a band value with
   several components, their texts are compared across components as well, but
   only pairs that share one of their rarest shingles, as all similar ones do.
4. Candidates are confirmed on their full shingle sets, and the confirmed
   links are followed to connected components.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.llm.texts import WorkerCache, map_columns
from logflow.operators.graph import smallest_reachable
from logflow.session import checkpoint_root

# Two texts of similarity s agree in a band with probability s ** BAND_BINS.
# At 0.8, the chance that they agree in none of the bands is below 1e-6.
BANDS = 20
BAND_BINS = 3
BINS = BANDS * BAND_BINS

# Odd constants that spread hashes over 64 bits (golden ratio and two primes).
SPREAD = np.array([0x9E3779B97F4A7C15], np.uint64)
MIX_A = np.uint64(0xBF58476D1CE4E5B9)
MIX_B = np.uint64(0x94D049BB133111EB)

_word_hashes = WorkerCache(partial(map, xxhash.xxh3_64_intdigest))


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * MIX_A
    values = (values ^ (values >> np.uint64(27))) * MIX_B
    return values ^ (values >> np.uint64(31))


def shingle_sets(texts: list, size: int) -> list[np.ndarray]:
    """Each text's distinct hashed runs of ``size`` words, sorted.

    Words are parted by ASCII white space and compared with A-Z in lower case.
    A text of fewer words is one run; one without words has none.
    """
    sets = []
    for text in texts:
        # On bytes, lower() and split() touch ASCII characters only.
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        if not words:
            sets.append(np.empty(0, np.uint64))
            continue
        hashes = np.fromiter(map(_word_hashes.lookup(words), words), np.uint64, len(words))
        runs = np.full(max(len(words) - size, 0) + 1, min(len(words), size), np.uint64)
        for i in range(min(size, len(words))):
            runs = _mix(runs * SPREAD + hashes[i:i + len(runs)])
        sets.append(np.unique(runs))
    return sets


def fill_bins(shingles: np.ndarray, bins: int = BINS) -> np.ndarray:
    """The sketch: per bin, the smallest value thrown in the first round to reach it."""
    empty = np.uint64(2**64 - 1)
    sketch = np.full(bins, empty)
    for turn in range(2 * bins):
        thrown = _mix(shingles + np.uint64(turn + 1) * SPREAD)
        values = (thrown >> np.uint64(8)) | np.uint64(turn << 56)
        if turn < bins:
            np.minimum.at(sketch, (thrown % np.uint64(bins)).astype(np.intp), values)
        else:
            sketch[turn - bins] = min(sketch[turn - bins], values.min())
        if sketch.max() != empty:
            break
    return sketch


def _sketch_columns(ids: list, texts: list, size: int) -> tuple:
    counts, first, second, bands = [], [], [], []
    numbers = np.arange(BANDS, dtype=np.uint64)
    for shingles in shingle_sets(texts, size):
        counts.append(len(shingles))
        first.append(int(_mix(shingles).sum().astype(np.int64)))
        second.append(int(_mix(shingles ^ SPREAD).sum().astype(np.int64)))
        if len(shingles):
            keys = numbers
            for column in fill_bins(shingles).reshape(BANDS, BAND_BINS).T:
                keys = _mix(keys * SPREAD + column)
            bands.append(keys.view(np.int64))
        else:
            bands.append([])
    return ids, counts, first, second, bands


def _set_columns(ids: list, texts: list, size: int) -> tuple:
    return ids, [s.view(np.int64) for s in shingle_sets(texts, size)]


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return both.where(100 * common >= percent * union).select("a", "b")


def _possible_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that may be similar enough; no other pair is.

    With every set in the same order, rarest shingles first, similar sets must
    share one of their first few. Where that one stands bounds what can follow.
    """
    entries = sets.select("id", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    repeated = entries.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    ordered = (entries.join(repeated, "shingle").groupBy("id", "component", "n")
               .agg(F.array_sort(F.collect_list(F.struct("texts", "shingle"))).alias("common"))
               # Shingles of no other set come first and match nothing.
               .withColumn("alone", F.col("n") - F.size("common")))
    first = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - F.col("alone")
    heads = (ordered.select("id", "component", "n", "alone",
                            F.posexplode(F.slice("common", F.lit(1), F.greatest(first, F.lit(0)).cast("int"))))
             .select("id", "component", "n", F.col("col.shingle").alias("shingle"),
                     (F.col("n") - F.col("alone") - F.col("pos")).alias("rest")))
    a, b = heads.alias("a"), heads.alias("b")
    return (a.join(b, "shingle").where("a.id > b.id and a.component <> b.component")
            .where((100 + percent) * F.least("a.rest", "b.rest") >= percent * (F.col("a.n") + F.col("b.n")))
            .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id): one row per document.

    Two documents are linked when the shingles they share are at least
    ``percent`` of all their shingles. ``component_id`` is the smallest id
    that a document reaches over links, itself included. Null texts and texts
    without words have no shingles and no links. Rows without an id come back
    without a component and link nothing. Repeated rows of one id are kept,
    each with its own count. Other columns of ``docs`` play no part.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    sketches = map_columns(
        docs, partial(_sketch_columns, size=shingle_words),
        f"id {id_type}, n long, h1 long, h2 long, bands array<long>").checkpoint()

    usable = sketches.where("n > 0 and id is not null")
    originals = usable.groupBy("n", "h1", "h2").agg(F.min("id").alias("original"))
    keys = (usable.join(originals, ["n", "h1", "h2"]).where("id = original")
            .select("id", "n", F.explode("bands").alias("band")))
    repeated = (keys.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high"))
                .where("low < high").select("band"))
    # Only bands that several texts share go on.
    shared = keys.join(repeated, "band").checkpoint()
    involved = shared.select("id").distinct()
    sets = map_columns(
        docs.join(involved, "id", "left_semi"), partial(_set_columns, size=shingle_words),
        f"id {id_type}, shingles array<long>").dropDuplicates(["id"]).checkpoint()

    # The text with the largest share of shingles that others have is central.
    own = (sets.select("id", F.explode("shingles").alias("shingle"))
           .groupBy("shingle").agg(F.count("*").alias("texts"), F.min("id").alias("id"))
           .where("texts = 1").groupBy("id").agg(F.count("*").alias("own")))
    share = 1 - F.coalesce("own", F.lit(0)) / F.col("n")
    pivots = shared.join(own, "id", "left").groupBy("band").agg(
        F.max(F.struct(share.alias("share"), "id"))["id"].alias("pivot"))
    stars = shared.join(pivots, "band").where("id <> pivot").select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct()
    links = _confirm(stars, sets, percent).checkpoint()
    groups = smallest_reachable(links, "a", "b")

    placed = (shared.join(groups, shared.id == groups.node, "left")
              .select("band", "id", F.coalesce("component", "id").alias("component")))
    split = (placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("band"))
    unsettled = placed.join(split, "band", "left_semi").select("id", "component").distinct()
    across = _possible_pairs(sets.join(unsettled, "id"), percent)
    links = links.union(_confirm(across, sets, percent))
    copies = usable.join(originals, ["n", "h1", "h2"]).select(F.col("id").alias("a"), F.col("original").alias("b"))
    components = smallest_reachable(links.union(copies), "a", "b")
    return (sketches.select("id", "n").join(components, F.col("id") == F.col("node"), "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id")))
