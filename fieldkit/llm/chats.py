"""Training conversations from trees of replies.

Self-joins that double their reach give every message its depth and the total score of the branch above it.
The best branches of each tree are chosen, the same joins taken backwards list their messages, and each
branch becomes one formatted conversation with a mask over what the assistant says. Texts that hold
control strings are escaped, so a conversation can be read back exactly."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldkit.llm.scratch import saved

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
MESSAGE = ["conv_id", "message_id"]


def escaped(text: Column) -> Column:
    """``text`` without control strings: a backslash goes before each backslash and each ``|`` behind ``<``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def chained(turns: DataFrame) -> DataFrame:
    """Conversations without branches (``conv_id, turn, role, text``) as messages, each a reply to the one before.

    Rows go by ``turn``, nulls first, and where these are equal by role and text; repeated rows all stay."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", F.xxhash64("text"))
    place = F.row_number().over(order)
    return turns.select("conv_id", place.alias("message_id"), "role", "text").select(
        "conv_id", "message_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"),
        F.lit(0.0).alias("score"), "role", "text")


def best_branches(messages: DataFrame, keep: int = 1) -> DataFrame:
    """``conv_id, message_id, branch, place`` of the messages on the ``keep`` best branches of each conversation.

    A branch runs from a message without a parent in the table to one without a reply. It ranks by the mean score of
    its messages, then by its last message's id. Messages that reply to themselves in a circle are on no branch."""
    one = messages.where("message_id is not null").groupBy(*MESSAGE).agg(F.min(F.struct("parent_id", "score")).alias("m"))
    steps = [saved(one.select(*MESSAGE, F.col("m.parent_id").alias("up"), F.coalesce(F.col("m.score").cast("double"), F.lit(0.0)).alias("total"),
                              F.lit(1).alias("place")), "replies")]
    replied = steps[0].select("conv_id", F.col("up").alias("message_id"))
    levels, before = [], None
    # messages whose branch has reached its start stay in the table of that step and are not joined again
    while (left := (open_ := steps[-1].where("up is not null")).count()) and left != before:  # every step ends a branch that has a start
        levels.append(open_.select("conv_id", F.col("message_id").alias("node"), "up"))
        known = reduce(DataFrame.union, [s.where("up is null") for s in steps], open_)
        above = known.select("conv_id", F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"),
                             F.col("place").alias("further"))
        steps.append(saved(open_.join(above, ["conv_id", "up"], "left").select(
            *MESSAGE, F.col("next").alias("up"), (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
            (F.col("place") + F.coalesce("further", F.lit(0))).alias("place")), "replies"))
        before = left
    ended = reduce(DataFrame.union, [s.where("up is null") for s in steps])
    rank = Window.partitionBy("conv_id").orderBy(F.desc(F.col("total") / F.col("place")), "message_id")
    nodes = (ended.join(replied, MESSAGE, "left_anti").withColumn("branch", F.row_number().over(rank)).where(F.col("branch") <= keep)
             .select("conv_id", F.col("message_id").alias("node"), "branch"))
    for level in reversed(levels):  # distances are sums of different powers of two, so none comes twice
        nodes = nodes.join(level, ["conv_id", "node"], "left").select(
            "conv_id", "branch", F.explode(F.array_compact(F.array("node", "up"))).alias("node"))
    return nodes.withColumnRenamed("node", "message_id").join(ended.select(*MESSAGE, "place"), MESSAGE)


def formatted_chats(messages: DataFrame, keep: int = 1, learned_role: str = LEARNED_ROLE) -> DataFrame:
    """One row per conversation and chosen branch: ``conv_id, branch, formatted, turns``.

    ``messages`` has ``conv_id, message_id, parent_id, score, role, text``; see :func:`best_branches` for what is chosen. ``turns``
    tells for every turn where its text ``start``s in ``formatted``, how many characters of the turn it ``skip``s, its ``length``
    there, and whether a model learns from it (``learned``). Null texts and roles count as empty, null scores as
    0. Messages with a null id are left out; of those that share one, the first by role and text stays.
    A conversation becomes one string, so its turns meet in one task, in a single shuffle of the texts."""
    chosen = best_branches(messages, keep).groupBy(*MESSAGE).agg(F.collect_list(F.struct("branch", "place")).alias("on"))
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    # a chosen message's places are put right before its text, so that both meet without a join of the texts
    rows = messages.where("message_id is not null").select(*MESSAGE, role, text, F.lit(None).cast(chosen.schema["on"].dataType).alias("on"))
    places = chosen.repartition("conv_id").select(*MESSAGE, F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"), "on")
    by_message = Window.partitionBy("conv_id").orderBy("message_id", F.col("on").isNull(), "role", F.xxhash64("text"))
    said = rows.union(places).withColumn("on", F.lag("on").over(by_message)).where("text is not null and on is not null")
    said = said.select("conv_id", F.explode("on").alias("on"), "role", "text").select("conv_id", "on.*", "role", "text")
    head = F.concat(F.lit(START), escaped(F.col("role")), F.lit(SEPARATOR))
    said = said.select("conv_id", "branch", "place", (F.col("role") == learned_role).alias("learned"), head.alias("head"), escaped(F.col("text")).alias("body"))
    said = said.withColumns({"skip": F.char_length("head"), "length": F.char_length("body")})
    so_far = Window.partitionBy("conv_id", "branch").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    ends = F.sum(F.col("skip") + F.col("length") + len(END)).over(so_far)
    said = said.withColumn("start", ends - F.col("length") - len(END))
    turn = F.struct("place", F.concat("head", "body", F.lit(END)).alias("piece"), F.struct("start", "skip", "length", "learned").alias("turn"))
    return said.groupBy("conv_id", "branch").agg(F.sort_array(F.collect_list(turn)).alias("all")).select(
        "conv_id", "branch", F.array_join(F.transform("all", lambda x: x.piece), "").alias("formatted"), F.transform("all", lambda x: x.turn).alias("turns"))


def read_turns(formatted: Column, turns: Column) -> Column:
    """``role``, ``text`` and ``learned`` (the text that a model learns from, else null) of every turn, read from the output."""
    def read(turn: Column, at: Column) -> Column:
        body = F.substr(turn, at.skip + 1, at.length)
        role = F.substring_index(F.substr(turn, F.lit(len(START) + 1)), SEPARATOR, 1)
        text = F.substr(turn, F.locate(SEPARATOR, turn) + len(SEPARATOR))
        return F.struct(unescaped(role).alias("role"), unescaped(text).alias("text"), F.when(at.learned, unescaped(body)).alias("learned"))

    pieces = F.slice(F.split(formatted, END.replace("|", r"\|")), 1, F.size(turns))
    return F.zip_with(pieces, turns, read)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations stored turn by turn (``conv_id, turn, role, text``) and reads them back: ``conv_id``, ``n_turns``,
    digests of all turns and of the text under the loss mask, and the lengths of the latter and of the output."""
    made = formatted_chats(chained(turns))
    read = made.select("conv_id", F.char_length("formatted").cast("long").alias("formatted_chars"), read_turns(F.col("formatted"), F.col("turns")).alias("read"))
    told = F.array_join(F.transform("read", lambda x: F.concat(x.role, F.lit("\n"), x.text, F.lit("\n"))), "")
    loss = F.array_join(F.transform("read", lambda x: x.learned), "")  # nulls are left out
    return read.select("conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                       F.char_length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")
