"""Payload profiling and message-template learning.

``payload_key_profile`` watches the agents' JSON for schema drift.
``log_template_clustering`` learns templates per (ident, token count, first
token): a token position whose values vary a lot inside its group becomes a
wildcard. ``rare_message_detection`` scores each decoded message by how rare
its template is for its host and program.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logflow.operators.decode import parse_payloads, payload_is_object, payload_is_valid
from logflow.operators.messages import decoded_ok_rows
from logflow.plans.common import tables

# JSON type names by the variant type that holds the value.
VARIANT_TO_JSON_TYPE = [
    ("STRING", "string"), ("BOOLEAN", "boolean"), ("VOID", "null"),
]
WILDCARD = "<*>"
# A token position with more than this many distinct values in its group is a parameter.
MAX_LITERAL_VALUES = 4
# Tokens holding a digit are parameters from the start.
NUMERIC_TOKEN = r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*"


def json_type(kind: F.Column) -> F.Column:
    """JSON type name from a variant's schema string."""
    out = F.when(kind.startswith("OBJECT"), F.lit("object")).when(
        kind.startswith("ARRAY"), F.lit("array"))
    for variant_type, name in VARIANT_TO_JSON_TYPE:
        out = out.when(kind == F.lit(variant_type), F.lit(name))
    return out.otherwise(F.lit("number"))


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """(json_key, json_type) -> number of messages holding it.

    Only payloads that are one valid JSON object count. The object is read
    as a map of variants and exploded in the same step as the parse, so each
    payload is parsed once.
    """
    (messages,) = tables(spark, data_dir, "messages")
    parsed = parse_payloads(messages.select("value"), "value")
    as_map = F.try_variant_get(F.col("_w"), "$[0]", "map<string,variant>")
    keep = payload_is_valid() & payload_is_object(F.col("value"))
    entries = parsed.select(F.explode(F.when(keep, as_map)).alias("json_key", "_v"))
    return (entries.groupBy("json_key", json_type(F.schema_of_variant("_v")).alias("json_type"))
            .agg(F.count(F.lit(1)).alias("messages")))


def masked_text(message: F.Column) -> F.Column:
    """The message with a wildcard for each token that holds a digit; masking it again changes nothing."""
    return F.regexp_replace(message, NUMERIC_TOKEN, WILDCARD)


def learned_templates(rows: DataFrame) -> DataFrame:
    """Add ``template`` to rows with ``ident`` and ``message``.

    Only the distinct masked texts are taken apart to learn which positions vary.
    """
    def grouped(texts: DataFrame) -> DataFrame:
        return texts.withColumn("_tok", F.split("_masked", " ")).withColumn("_group", F.struct(
            F.col("ident"), F.size("_tok").alias("n"), F.col("_tok")[0].alias("head")))

    rows = rows.withColumn("_masked", masked_text(F.col("message")))
    masked = grouped(rows)
    positions = grouped(rows.select("ident", "_masked").distinct()).select(
        "_group", F.posexplode("_tok").alias("pos", "tok"))
    variable = (positions.distinct().groupBy("_group", "pos").agg(F.count(F.lit(1)).alias("values"))
                .where(F.col("values") > MAX_LITERAL_VALUES)
                .groupBy("_group").agg(F.collect_set("pos").alias("_wild")))
    joined = masked.join(variable, "_group", "left")
    template = F.array_join(F.transform(
        "_tok", lambda t, i: F.when(F.array_contains(F.coalesce("_wild", F.array().cast("array<int>")), i),
                                    F.lit(WILDCARD)).otherwise(t)), " ")
    return joined.withColumn("template", template).drop("_masked", "_tok", "_group", "_wild")


def log_template_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned templates per ident with message and host counts.

    Messages that differ only in numbers are counted per host first, and the
    templates are learned from those counts.
    """
    rows = decoded_ok_rows(tables(spark, data_dir, "messages")[0], ["host_key", "ident", "message"],
                           where=F.col("message").isNotNull())
    texts = (rows.groupBy("host_key", "ident", masked_text(F.col("message")).alias("masked"))
             .agg(F.count(F.lit(1)).alias("messages"), F.min("message").alias("example"))
             .withColumnRenamed("masked", "message").persist())
    return (learned_templates(texts).groupBy("ident", "template")
            .agg(F.sum("messages").alias("messages"),
                 F.count_distinct("host_key").alias("hosts"),
                 F.min("example").alias("example")))


def rare_message_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decoded message scored by the rarity of its template on its host.

    rarity = -ln(template count / message count) within (host_key, ident);
    higher is rarer.
    """
    rows = decoded_ok_rows(tables(spark, data_dir, "messages")[0],
                           ["host_key", "ident", "message", "time_stamp"], where=F.col("message").isNotNull())
    # As one struct, a missing host or program equals another missing one.
    rows = rows.select("msg_id", "host_key", "ident", "time_stamp", F.struct("host_key", "ident").alias("_source"),
                       masked_text(F.col("message")).alias("message")).persist()
    # Templates are learned and counted on the distinct texts of each source.
    texts = learned_templates(rows.groupBy("_source", "ident", "message").agg(F.count(F.lit(1)).alias("rows")))
    template, source = Window.partitionBy("_source", "template"), Window.partitionBy("_source")
    counts = texts.select("_source", "message", "template", F.sum("rows").over(template).alias("template_count"),
                          F.sum("rows").over(source).alias("group_count"))
    scored = rows.join(counts, ["_source", "message"])
    return scored.select(
        "msg_id", "host_key", "ident", "time_stamp", "template", "template_count", "group_count",
        (-F.log(F.col("template_count") / F.col("group_count"))).alias("rarity"))
