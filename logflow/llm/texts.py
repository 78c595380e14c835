"""Reading corpus tables and running Python over whole texts in small batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import logflow
from logflow.session import configure_session

# Rows handed to Python at once. Texts are never cut, so this bounds a batch
# to a thousand times the longest text.
ROWS_PER_BATCH = 1000

# Labelled rows read per label. The sample that a model is fitted on stays
# this small however many rows are labelled.
ROWS_PER_LABEL = 3000

# Texts are put together into pieces of work of about this many words.
WORDS_AT_ONCE = 200_000

# ASCII white space, the only characters that part words and pad lines.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure_session(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic", rows_per_label: int = ROWS_PER_LABEL) -> list[tuple[str | None, int]]:
    """Up to ``rows_per_label`` texts of each label, chosen by a hash of their id."""
    order = F.xxhash64(F.col(id_col).cast("string"))
    ids = None
    for label in (0, 1):
        part = (labels.where((F.col(label_col) == label) & F.col(id_col).isNotNull())
                .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"), order.alias("order"))
                .orderBy("order", "id").limit(rows_per_label))
        ids = part if ids is None else ids.union(part)
    # At most twice rows_per_label small rows are broadcast.
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .join(F.broadcast(ids), "id").orderBy("order", "id").select("text", "label").collect())
    return [(row.text, row.label) for row in rows]


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package from the driver's folder, where they see it.

    On a cluster without such a folder the package must be installed. Matrix
    products keep to one thread, as Spark runs a task on every core already.
    """
    spark.sparkContext.environment.setdefault("OPENBLAS_NUM_THREADS", "1")
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(logflow.__file__).parents[1]))


def map_columns(df: DataFrame, function: Callable[..., tuple], schema: str) -> DataFrame:
    """Apply ``function`` to the columns of each batch, given and returned as lists."""
    share_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = function(*(column.to_pylist() for column in batch.columns))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, field.type) for values, field in zip(columns, arrow_schema)],
                    schema=arrow_schema)

    return df.mapInArrow(run, schema)


def text_portions(texts: list[list]) -> list[tuple[int, int]]:
    """Cuts split texts into stretches of about ``WORDS_AT_ONCE`` words; a longer text stands alone."""
    cuts, size = [0], 0
    for number, words in enumerate(texts):
        if size and size + len(words) > WORDS_AT_ONCE:
            cuts.append(number)
            size = 0
        size += len(words)
    return list(zip(cuts, [*cuts[1:], len(texts)]))


class WorkerCache:
    """Remembers a function's value per key, in two generations of bounded size.

    Keys still in use when the young generation fills up are found in the old
    one and move back; the rest are forgotten. One cache lives as long as its
    Python worker, so frequent keys are computed once per worker. Workers go from
    job to job, so only the cache used last keeps its values.
    """

    in_use: WorkerCache | None = None

    def __init__(self, compute: Callable[[list], Iterable], size: int = 300_000):
        self.compute, self.size, self.young, self.old = compute, size, {}, {}

    def lookup(self, keys: list) -> Callable:
        """A function from each of ``keys`` to its value; missing ones are computed together."""
        if WorkerCache.in_use is not self:
            if WorkerCache.in_use:
                WorkerCache.in_use.young, WorkerCache.in_use.old = {}, {}
            WorkerCache.in_use = self
        if len(self.young) > self.size:
            self.young, self.old = {}, self.young
        missing = []
        for key in set(keys).difference(self.young):
            value = self.old.get(key)
            if value is None:
                missing.append(key)
            else:
                self.young[key] = value
        if missing:
            self.young.update(zip(missing, self.compute(missing)))
        return self.young.__getitem__
