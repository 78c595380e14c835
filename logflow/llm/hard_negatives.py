"""Hard negatives: rows of another label that an anchor finds nearly as close as its positives.

All anchors are compared with all rows, in blocks. Within a block, components of
several rows are packed into separate fields of one wide integer (all made
non-negative first, so that no field borrows from its neighbour). One
multiplication per anchor component then serves all packed rows, and their exact
inner products are read out of the fields of the sum. A wide integer is held in a
double where the 53 bits of its mantissa are enough, as matrix products of doubles
are fast, and in a Python integer otherwise.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logflow.llm.texts import share_package
from logflow.session import checkpoint_root

DOUBLE_BITS = 53
INTEGER_BITS = 1024

# The most anchors and rows that meet in one task, on average, and how many scores it
# holds at once. They do not depend on the data, so neither does a task's memory.
ANCHORS_PER_BLOCK = 32768
ROWS_PER_BLOCK = 16384
SCORES_AT_ONCE = 1 << 21


class PackedRows:
    """Rows of whole numbers, packed for exact inner products with anchors whose components lie in a range."""

    def __init__(self, rows: np.ndarray, least: int, most: int):
        self.low_anchor, self.low_row = least, int(rows.min(initial=0))
        top = rows.shape[1] * (most - least) * (int(rows.max(initial=0)) - self.low_row)
        self.bits = max(top.bit_length(), 1)
        self.kind = np.float64 if self.bits <= DOUBLE_BITS else object
        fields = (DOUBLE_BITS if self.kind is np.float64 else max(INTEGER_BITS, self.bits)) // self.bits
        raised = self._raise(rows, self.low_row)
        padded = np.zeros((-(-len(rows) // fields) * fields, rows.shape[1]), self.kind)
        padded[:len(rows)] = raised
        self.packed = sum(padded[field::fields] * (1 << self.bits * field) for field in range(fields)).T
        self.fields, self.sums = fields, self._whole(raised.sum(axis=1))

    def _raise(self, matrix: np.ndarray, low: int) -> np.ndarray:
        return (matrix - low).astype(float) if self.kind is np.float64 else matrix.astype(object) - low

    def _whole(self, values: np.ndarray) -> np.ndarray:
        return values.astype(np.int64) if self.kind is np.float64 else values

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """One line per anchor, one column per row."""
        raised = self._raise(anchors, self.low_anchor)
        wide = self._whole(raised @ self.packed)
        scores = np.empty((len(anchors), wide.shape[1] * self.fields), wide.dtype)
        for field in range(self.fields):
            scores[:, field::self.fields] = (wide >> self.bits * field) & ((1 << self.bits) - 1)
        # What raising the components added goes again.
        of_anchors = self._whole(raised.sum(axis=1)) + self.low_anchor * anchors.shape[1]
        added = of_anchors[:, None] * self.low_row + self.sums[None, :] * self.low_anchor
        return (scores[:, :len(self.sums)] + added).astype(np.int64)


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as lines of a matrix, the short ones filled up with zeros."""
    lists = vectors.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    matrix = np.zeros((len(lists), width), np.int64)
    matrix[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return matrix


def _first(keys: np.ndarray, scores: np.ndarray, columns: np.ndarray, most: int) -> np.ndarray:
    """Which entries are among the ``most`` best of their key; columns settle ties."""
    order = np.lexsort((columns, -scores, keys))
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    return order[place < most]


def _positives(scores: np.ndarray, same: np.ndarray, _: pa.Table, most: int) -> tuple:
    """(anchor, row) of the best rows with each anchor's own label."""
    masked = np.where(same, scores, np.iinfo(np.int64).min)
    least = np.partition(masked, max(masked.shape[1] - most, 0), axis=1)[:, max(masked.shape[1] - most, 0)]
    line, column = np.nonzero(same & (masked >= least[:, None]))
    best = _first(line, scores[line, column], column, most)
    return line[best], column[best], {}


def _negatives(scores: np.ndarray, other: np.ndarray, anchors: pa.Table, most: int,
               closeness: tuple[int, int]) -> tuple:
    """(anchor, row, positive) of the best rows of other labels in the range that each positive allows."""
    positives = anchors["positives"].to_pylist()
    found = []
    for place in range(max(map(len, positives), default=0)):
        given = [p[place] if place < len(p) else None for p in positives]
        # An anchor without such a positive gets an empty range.
        low = np.array([-(-closeness[0] * p["score"] // 100) if p else 1 for p in given])
        high = np.array([closeness[1] * p["score"] // 100 if p else 0 for p in given])
        line, column = np.nonzero(other & (scores >= low[:, None]) & (scores <= high[:, None]))
        best = _first(line, scores[line, column], column, most)
        found.append((line[best], column[best], [given[i]["id"] for i in line[best]],
                      [given[i]["score"] for i in line[best]]))
    if not found:
        return np.empty(0, int), np.empty(0, int), {"positive_id": [], "positive_score": []}
    line, column, ids, values = zip(*found)
    return (np.concatenate(line), np.concatenate(column),
            {"positive_id": sum(ids, []), "positive_score": sum(values, [])})


def _search(anchors: pa.Table, rows: pa.Table, choose: Callable, same_label: bool) -> pa.Table:
    """Score the rows of one block for its anchors and keep what ``choose`` picks."""
    rows = rows.sort_by("id")
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    width = max(pc.max(pc.list_value_length(table["vector"])).as_py() or 0 for table in (anchors, rows))
    queries = _matrix(anchors["vector"], width)
    packed = PackedRows(_matrix(rows["vector"], width), int(queries.min(initial=0)), int(queries.max(initial=0)))
    step = max(1, SCORES_AT_ONCE // max(len(rows), 1))
    parts = []
    for begin in range(0, len(anchors) if len(rows) else 1, step):
        part = anchors.slice(begin, step)
        own = part["id"].to_numpy()
        same = part["label"].to_numpy()[:, None] == labels
        scores = packed.scores(queries[begin:begin + step])
        line, column, more = choose(scores, same & (own[:, None] != ids) if same_label else ~same, part)
        parts.append(pa.table({"anchor_id": own[line], "id": ids[column], "score": scores[line, column], **more}))
    return pa.concat_tables(parts)


def _each_with_each(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], search: Callable,
                    schema: str) -> DataFrame:
    """Apply ``search`` to every block of anchors with every block of rows."""
    share_package(rows.sparkSession)

    def dealt(frame: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        return frame.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).groupBy("anchor_block", "row_block")

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        return search(left, right).cast(arrow_schema) if len(left) and len(right) else arrow_schema.empty_table()

    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return dealt(anchors, "anchor_block", blocks[0], "row_block", blocks[1]).cogroup(
        dealt(rows, "row_block", blocks[1], "anchor_block", blocks[0])).applyInArrow(run, schema)


def _ranked(found: DataFrame, keys: list[str], most: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", scale: int = 256, positives: int = 5, negatives: int = 5,
                        closeness: tuple[int, int] = (80, 100)) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Scores are inner products of components times ``scale``, rounded down. Higher
    ones come first, equal ones by id. The positives of an anchor are its first
    ``positives`` other rows with its label. For each of them the first ``negatives``
    rows of other labels follow whose score is within ``closeness`` percent of the
    positive's. ``is_anchor`` is a condition on the columns of ``rows``.

    Rows without an id, a label or a vector take no part, nor do those with a null,
    NaN or infinite component or a squared length (scaled) of 2**63 or more, whose
    scores 64 bits cannot hold. Of several rows with one id the one with the smallest
    label and vector counts. Short vectors count as filled up with zeros.
    """
    checkpoint_root(rows.sparkSession)
    scaled = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    squares = F.aggregate(scaled, F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    finite = ~F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = (rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite & (squares < 2.0**63))
              .select(F.col(id_col).cast("long").alias("id"),
                      F.struct(F.col(label_col).alias("label"), scaled.alias("vector"), is_anchor.alias("anchor"))
                      .alias("row"))
              .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*").checkpoint())
    n_rows, n_anchors = usable.agg(F.count("*"), F.count_if("anchor")).first()
    blocks = -(-n_anchors // ANCHORS_PER_BLOCK) or 1, -(-n_rows // ROWS_PER_BLOCK) or 1
    table = usable.select("id", "label", "vector")
    # New columns, so that Spark can tell the two sides apart.
    anchors = usable.where("anchor").select(*[F.col(name).alias(name) for name in table.columns])

    near = _each_with_each(anchors, table, blocks, partial(_search, choose=partial(_positives, most=positives),
                                                           same_label=True), "anchor_id long, id long, score long")
    chosen = (_ranked(near, ["anchor_id"], positives).groupBy(F.col("anchor_id").alias("id"))
              .agg(F.collect_list(F.struct("id", "score")).alias("positives")))
    choose = partial(_negatives, most=negatives, closeness=closeness)
    hard = _each_with_each(anchors.join(chosen, "id"), table, blocks, partial(_search, choose=choose, same_label=False),
                           "anchor_id long, id long, score long, positive_id long, positive_score long")
    return _ranked(hard, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
