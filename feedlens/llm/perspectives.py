"""Chat formatting: every dialogue once from the point of view of each participant.

The chosen participant speaks as the assistant; all others are users who carry
their own names, so that a model can tell them apart.  System turns stay system
turns.  The parts of the text to learn from are the assistant's turns.

Long dialogues give several samples, each for one block of turn numbers.  A later sample starts with the system
turn and the block before as history; only its own block is to be learned from, so each turn counts once.  No row or
group holds more than two blocks of a conversation.  All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYSTEM = "system"
#: Name of a participant whose role is missing.
NAMELESS = "unknown"
#: Turn numbers that one rendered sample adds to its history.
TURNS_PER_SAMPLE = 64


def rotate_perspectives(turns: DataFrame, turns_per_sample: int = TURNS_PER_SAMPLE) -> DataFrame:
    """Render ``turns`` (conv_id, turn, role, text) once for each participant.

    Columns: conv_id, perspective (the participant who is the assistant), sample
    (number of the block of turns), n_turns (history included), text, and loss_spans: the stretches
    of the text to learn from, as structs of a 0-based character ``start`` and an
    ``end`` behind the last one.  A span covers what the assistant says and the
    sign that ends the turn, not the header before it.

    Turns are ordered by number, then by speaker and text; a missing number comes
    first and counts to the first block.  A missing text is empty, a missing role is a
    participant called ``unknown``.  Repeated rows are repeated turns.  A
    conversation of system turns only has no participant and gives no row.
    Columns other than the four are ignored.
    """
    said = turns.select(
        "conv_id",
        F.coalesce(F.floor(F.col("turn") / turns_per_sample), F.lit(0)).alias("sample"),
        "turn",
        F.coalesce("role", F.lit(NAMELESS)).alias("speaker"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    turn = lambda own: F.struct("turn", "speaker", "text", F.lit(own).alias("own"))
    placed = F.explode(F.array(F.struct("sample", turn(True).alias("turn")), F.struct((F.col("sample") + 1).alias("sample"), turn(False).alias("turn"))))
    blocks = said.select("conv_id", placed.alias("at")).groupBy("conv_id", "at.sample").agg(F.sort_array(F.collect_list("at.turn")).alias("turns"))
    blocks = blocks.filter(F.exists("turns", lambda t: t["own"]))
    system = said.filter(F.col("speaker") == SYSTEM).groupBy(F.col("conv_id").alias("_conv")).agg(F.min(turn(False)).alias("system"))
    # the system turn, unless the sample has it already
    missing = F.col("system").isNotNull() & ~F.exists("turns", lambda t: t["speaker"] == SYSTEM) & (F.col("sample") > 0)
    blocks = blocks.join(system, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").select(
        "conv_id", "sample", F.when(missing, F.concat(F.array("system"), "turns")).otherwise(F.col("turns")).alias("turns")
    )
    speakers = said.filter(F.col("speaker") != SYSTEM).select(F.col("conv_id").alias("_conv"), F.col("speaker").alias("perspective"))
    views = blocks.join(speakers.distinct(), F.col("conv_id").eqNullSafe(F.col("_conv")))

    def header(turn):
        own = turn["speaker"] == F.col("perspective")
        role = F.when(own, F.lit("assistant")).when(turn["speaker"] == SYSTEM, F.lit(SYSTEM))
        return F.concat(F.lit("<|im_start|>"), F.coalesce(role, F.concat(F.lit("user name="), turn["speaker"])), F.lit("\n"))

    rendered = F.transform(
        "turns",
        lambda t: F.struct(
            header(t).alias("header"),
            F.concat(t["text"], F.lit("<|im_end|>")).alias("body"),
            (t["own"] & (t["speaker"] == F.col("perspective"))).alias("learn"),
        ),
    )
    length = lambda t: F.length(t["header"]) + F.length(t["body"]) + 1
    offset = lambda i: F.aggregate(F.slice("rendered", 1, i), F.lit(0), lambda total, t: total + length(t))
    spans = F.transform(
        "rendered",
        lambda t, i: F.when(
            t["learn"],
            F.struct(
                (offset(i) + F.length(t["header"])).alias("start"), (offset(i) + length(t) - 1).alias("end")
            ),
        ),
    )
    return views.withColumn("rendered", rendered).select(
        "conv_id",
        "perspective",
        "sample",
        F.size("rendered").alias("n_turns"),
        F.array_join(F.transform("rendered", lambda t: F.concat(t["header"], t["body"], F.lit("\n"))), "").alias("text"),
        F.array_compact(spans).alias("loss_spans"),
    )


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations from every participant's point of view."""
    return rotate_perspectives(spark.read.parquet(f"{folder}/conversations.parquet"))
