"""Training texts from conversations, once from the view of every participant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SEGMENT_TURNS = 256
CONTEXT_TURNS = 32


def _header(speaker: Column, role: Column) -> Column:
    own = F.when(role == speaker, F.lit("<|assistant|>")).when(role == "system", F.lit("<|system|>"))
    return F.concat(own.otherwise(F.concat(F.lit("<|user:"), role, F.lit("|>"))), F.lit("\n"))


def _system_texts(said: Column) -> Column:
    return F.transform(F.filter(said, lambda s: s["role"] == "system"), lambda s: s["text"])


def perspectives(turns: DataFrame, segment_turns: int = SEGMENT_TURNS,
                 context_turns: int = CONTEXT_TURNS) -> DataFrame:
    """Render each conversation with one participant after another as the assistant.

    turns: conv_id, turn, role, text; other columns are ignored. Returns conv_id, segment,
    speaker, text, begin, and learn: the stretches (start, end, in characters) that the speaker wrote,
    which a model should learn to produce. The other participants are named users; ``system``
    turns stay system turns and are never the speaker.

    Conversations are cut where the turn number passes a multiple of ``segment_turns``, so that
    one endless conversation still spreads over many tasks. Every part has a view for every
    participant of the whole conversation. It opens with the earlier system turns, each text once,
    and up to ``context_turns`` last turns of the part before, none of them to be learned. The
    part's own turns start at character ``begin``: joined from there on, in the order of
    ``segment``, a speaker's views give the whole conversation. Turns with equal numbers are ordered
    by role and text, and exact repeats count once. A turn without a number stands alone, after
    the others (segment null), after the system turns and in the view of who wrote it. A null role reads ``unknown``, a null text is empty.
    The marks ``<|`` and ``|>`` inside names and texts get a space between their characters, so that
    only real turns have headers.
    """
    role = F.coalesce(F.when(F.trim("role") != "", F.lower(F.trim("role"))), F.lit("unknown"))
    role, text = (F.replace(F.replace(c, F.lit("<|"), F.lit("< |")), F.lit("|>"), F.lit("| >"))
                  for c in (role, F.coalesce("text", F.lit(""))))
    alone = F.when(F.col("turn").isNull(), F.xxhash64(role, text))
    parts = (turns.select("conv_id", F.floor(F.col("turn") / segment_turns).alias("segment"), alone.alias("alone"),
                          F.struct("turn", role.alias("role"), text.alias("text")).alias("said"))
             .groupBy("conv_id", "segment", "alone")
             .agg(F.array_sort(F.collect_set("said")).alias("said")))
    own = F.array_sort(F.array_distinct(F.filter(F.transform("said", lambda s: s["role"]), lambda r: r != "system")))
    numbered = F.col("segment").isNotNull()
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy(F.col("segment").asc_nulls_last(), "alone")
    # Only these short columns of a conversation's parts meet in one task.
    short = parts.select("conv_id", "segment", "alone", own.alias("own"),
                         F.when(numbered, _system_texts(F.col("said"))).alias("rules"),
                         F.slice("said", F.greatest(F.lit(1), F.size("said") - context_turns + 1), context_turns).alias("last"))
    before = F.when(numbered, F.lag("last").over(order))
    around = short.select(
        F.struct("conv_id", "segment", "alone").alias("part"),
        F.when(numbered, F.array_sort(F.array_distinct(F.flatten(F.collect_list("own").over(whole))))).otherwise(F.col("own"))
        .alias("speakers"),
        F.coalesce(before, F.slice("last", 1, 0)).alias("context"),
        F.flatten(F.collect_list("rules").over(order.rowsBetween(Window.unboundedPreceding, -1))).alias("rules"))
    latest = F.reverse(F.array_distinct(F.reverse("rules")))
    rules = F.transform(F.array_except(latest, _system_texts(F.col("context"))),
                        lambda t: F.struct(F.lit("system").alias("role"), t.alias("text")))
    context = F.transform("context", lambda s: F.struct(s["role"].alias("role"), s["text"].alias("text")))
    plain = "array<struct<role:string,text:string>>"
    views = (parts.join(around, F.struct("conv_id", "segment", "alone").eqNullSafe(F.col("part")))
             .select("conv_id", "segment", "said", F.concat(rules.cast(plain), context.cast(plain)).alias("earlier"),
                     F.explode("speakers").alias("speaker")))

    def add(state: Column, said: Column) -> Column:
        head = _header(F.col("speaker"), said["role"])
        start = state["at"] + F.length(head)
        end = start + F.length(said["text"])
        own = F.struct(start.alias("start"), end.alias("end"))
        return F.struct((end + 1).alias("at"), F.concat(state["out"], F.array(head, said["text"], F.lit("\n"))).alias("out"),
                        F.when(said["role"] == F.col("speaker"), F.concat(state["learn"], F.array(own)))
                        .otherwise(state["learn"]).alias("learn"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"),
                     F.array().cast("array<struct<start:int,end:int>>").alias("learn"))
    none = first["learn"]
    return (views.withColumn("known", F.aggregate("earlier", first, add))
            .withColumn("known", F.struct("known.at", "known.out", none.alias("learn")))
            .withColumn("view", F.aggregate("said", F.col("known"), add))
            .select("conv_id", "segment", "speaker", F.array_join("view.out", "").alias("text"),
                    F.col("known.at").alias("begin"), "view.learn"))


def conversation_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation from the view of each of its participants."""
    return perspectives(spark.read.parquet(f"{tables_dir}/conversations.parquet"))
