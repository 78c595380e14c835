"""Payloads from the lines of a text archive, those printed over several lines put together again.

A payload printed over several lines starts with a line ``{`` and ends with the
first line ``}`` after it, and all of it is one JSON object. To find such lines
without reading an archive file in one task, a file is cut into chains: JSON
allows a line break only next to a bracket, comma or colon, so wherever two lines
meet without one, no payload can go on. Each split of a file finds its chains by
itself. Only what it must know of the splits before it, a row for each, is put in
order per file. Most lines are a chain of their own and go no further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logflow.operators.decode import parse_payloads, payload_is_object, payload_is_valid

SPLIT = ["file", "block"]


def archive_lines(spark: SparkSession, archive: str) -> DataFrame:
    """The lines of all files below ``archive`` with their file, split and place. Only line feeds end a line."""
    return spark.read.option("lineSep", "\n").text(archive).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"))


def with_chains(lines: DataFrame) -> DataFrame:
    """Add ``chain``, the place of the chain's first line, and ``alone`` for lines that are one by themselves."""
    text = F.btrim("value", F.lit(" \t\r"))
    marked = lines.select("*", (text == "").alias("blank"), F.right(text, F.lit(1)).isin("{", "[", ",", ":").alias("open"),
                          F.left(text, F.lit(1)).isin("}", "]", ",", ":").alias("closing"))
    inside = Window.partitionBy(*SPLIT).orderBy("place")
    solid = ~F.col("blank")
    before = F.last(F.when(solid, F.col("open")), ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, -1))
    marked = marked.withColumn("before", before).withColumn(
        "starts", solid & ~F.col("closing") & ~F.col("before"))  # NULL on a split's first line with text

    # Whether a split's first line starts a chain, and which chain runs on into a split, is up to those before it.
    splits = marked.groupBy(*SPLIT).agg(
        F.max_by(F.when(solid, F.col("open")), F.when(solid, F.col("place"))).alias("open"),
        F.max(F.when(F.col("starts"), F.col("place"))).alias("last"),
        F.min(F.when(solid, F.col("place"))).alias("first"),
        F.min_by(F.when(solid, F.col("closing")), F.when(solid, F.col("place"))).alias("closing"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    left_open = F.coalesce(F.last("open", ignorenulls=True).over(earlier), F.lit(False))
    splits = splits.withColumn("first_starts", ~F.col("closing") & ~left_open).withColumn(
        "last", F.coalesce("last", F.when(F.col("first_starts"), F.col("first"))))
    splits = splits.select(*SPLIT, "first_starts", F.last("last", ignorenulls=True).over(earlier).alias("running"))

    starts = F.coalesce("starts", F.col("first_starts") & solid)
    chained = marked.join(splits, SPLIT).withColumn("starts", starts)
    chain = F.last(F.when(F.col("starts"), F.col("place")), ignorenulls=True).over(inside)
    return chained.select("value", *SPLIT, "place", F.coalesce(chain, "running", F.lit(-1)).alias("chain"),
                          (F.col("starts") & F.coalesce(F.lead("starts").over(inside), F.lit(False))).alias("alone"))


def archived_payloads(lines: DataFrame) -> DataFrame:
    """One row ``value`` per payload: objects printed over several lines as one, every other line by itself."""
    chained = with_chains(lines)
    chains = (chained.where(~F.col("alone")).groupBy("file", "chain")
              .agg(F.array_sort(F.collect_list(F.struct("block", "place", "value")))["value"].alias("lines")))
    braces = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: F.get("lines", i) == "{")
    ends = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: F.get("lines", i) == "}")
    spans = (chains.withColumn("ends", ends).select("file", "chain", "lines", "ends", F.explode(braces).alias("start"))
             .withColumn("end", F.array_min(F.filter("ends", lambda i: i > F.col("start")))).where("end is not null")
             .select("file", "chain", "start", "end", F.array_join(
                 F.slice("lines", F.col("start") + 1, F.col("end") - F.col("start") + 1), "\n").alias("value")))
    whole = (parse_payloads(spans).where(payload_is_valid() & payload_is_object(F.col("value")))
             .groupBy("file", "chain", "end").agg(F.min(F.struct("start", "value")).alias("span"))
             .groupBy("file", "chain").agg(F.collect_list(F.struct("span.start", "end", "span.value")).alias("spans")))
    spans_or_none = F.coalesce("spans", F.array().cast(whole.schema["spans"].dataType))
    single = F.filter("lines", lambda line, i: ~F.exists(
        "spans", lambda span: (span["start"] <= i) & (i <= span["end"])))
    joined = chains.join(whole, ["file", "chain"], "left").withColumn("spans", spans_or_none)
    together = joined.select(F.explode(F.concat(single, F.transform("spans", lambda span: span["value"]))).alias("value"))
    return chained.where("alone").select("value").union(together)
