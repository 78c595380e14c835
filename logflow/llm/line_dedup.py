"""Removal of lines that several documents share, in DataFrame functions only.

Lines are compared by a normalised key. A key held by two or more documents
keeps its lines only in the document with the smallest id; everything else
about a text, line order included, stays as it is.

The lines themselves are never shuffled: only a 128-bit hash per line is, with
the counting combined before the shuffle. The texts meet the positions of
their dropped lines once, in one join on the document id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logflow.llm.texts import WHITE_SPACE

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), UPPER, UPPER.lower())


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = 10, carry: tuple[str, ...] = ()) -> DataFrame:
    """(id, n_lines, n_dropped, text, carried): every document with its remaining lines.

    Keys shorter than ``min_chars`` code points never count as shared. A null
    or empty text is one empty line. Rows without an id keep all their lines
    and make no line shared. Repeated rows of one id are one document, and
    each comes back with the same result. Columns named in ``carry`` come
    back as they are in the struct ``carried``; no other column of ``docs``
    plays a part, whatever its name.
    """
    docs = docs.select(F.col(id_col).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       F.struct(*carry).alias("carried"))
    # The text's own hash tells apart different texts under a repeated id.
    identity = [F.col("id"), F.xxhash64("text").alias("version")]
    keys = (docs.where(F.col("id").isNotNull())
            # The hash is there before the lines are dealt out, so it is taken once a text and not once a line.
            .select(*identity, F.split("text", "\n").alias("lines"))
            .select("id", "version", F.posexplode("lines").alias("pos", "line"))
            .select("id", "version", "pos", line_key(F.col("line")).alias("key"))
            .where(F.char_length("key") >= min_chars)
            .select("id", "version", "pos", F.xxhash64("key").alias("h1"),
                    F.xxhash64(F.lit(1), "key").alias("h2")))
    shared = (keys.groupBy("h1", "h2").agg(F.min("id").alias("keeper"), F.max("id").alias("last"))
              .where("keeper < last").select("h1", "h2", "keeper"))
    dropped = (keys.join(shared, ["h1", "h2"]).where("id > keeper")
               .groupBy("id", "version").agg(F.collect_set("pos").alias("dropped")))
    lines = F.split("text", "\n")

    def without_dropped(every: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(every) - 1), "dropped")
        return F.array_join(F.transform(kept, lambda i: F.get(every, i)), "\n")

    return (docs.select(*identity, "text", "carried").join(dropped, ["id", "version"], "left")
            .select(
                F.col("id").alias(id_col),
                F.size(lines).cast("long").alias("n_lines"),
                F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
                # As the variable of a lambda, the split text is there for every line and not split again.
                F.when(F.col("dropped").isNull(), F.col("text"))
                .otherwise(F.get(F.transform(F.array(lines), without_dropped), F.lit(0))).alias("text"), "carried"))
