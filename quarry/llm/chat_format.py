"""Conversations as training text, with one example per assistant turn.

A formatted conversation is the concatenation of its turns, each written as

    ### role
    text</turn>

Backslashes and the two control strings are escaped inside roles and texts, so
a formatted conversation always reads back as it was.  A training example is an
assistant turn with everything before it as context.  Examples of one
conversation share its formatted text and differ in how much of it they use,
so storage grows with the conversation, not with its square.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HEADER = "### "
TURN_END = "</turn>"
ASSISTANT = "assistant"

#: Escapes in the order in which they are applied; reading back reverses it.
ESCAPES = [("\\", "\\b"), ("###", "\\h"), (TURN_END, "\\t")]
#: Roles stand on a line of their own.
ROLE_ESCAPES = [*ESCAPES, ("\n", "\\n")]


def escape(text: Column, escapes=ESCAPES) -> Column:
    for plain, code in escapes:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column, escapes=ESCAPES) -> Column:
    for plain, code in reversed(escapes):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, formatted``.

    Turns are in ascending order of ``turn``, then role and text; null turns
    come last.  Null roles and texts are empty.  Repeated rows are repeated
    turns.  Rows with a null ``conv_id`` form one conversation.  Columns
    besides ``conv_id, turn, role, text`` are ignored.
    """
    turn = F.struct(F.col("turn").isNull().alias("late"), F.col("turn"),
                    F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    written = F.transform("turns", lambda t: F.concat(
        F.lit(HEADER), escape(t["role"], ROLE_ESCAPES), F.lit("\n"), escape(t["text"]),
        F.lit(f"{TURN_END}\n")))
    return (turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
                 .select("conv_id", F.array_join(written, "").alias("formatted")))


def written_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, still escaped, without their ends."""
    return F.filter(F.split(formatted, f"{TURN_END}\n", -1), lambda t: t != "")


def turn_role(written: Column) -> Column:
    role = F.substring_index(written, "\n", 1)
    return unescape(F.substr(role, F.lit(len(HEADER) + 1)), ROLE_ESCAPES)


def turn_text(written: Column) -> Column:
    return unescape(F.substr(written, F.length(F.substring_index(written, "\n", 1)) + 2))


def expand_examples(formatted: DataFrame, with_context: bool = False) -> DataFrame:
    """One row per assistant turn of the formatted conversations.

    Columns: ``conv_id``; ``turn``, its place from 0; ``context_chars``, how much
    of the formatted conversation precedes the trainable part;
    ``trainable_chars``, its length there; ``reply``, the trainable text
    without escapes.  ``with_context`` adds the ``context`` itself, which for
    long conversations takes far more space than they do.  A conversation
    without assistant turns has no examples.
    """
    before = (Window.partitionBy("conv_id").orderBy("turn")
              .rowsBetween(Window.unboundedPreceding, -1))
    kept = ["conv_id", "formatted"] if with_context else ["conv_id"]
    header = F.length(F.substring_index("written", "\n", 1)) + 1
    examples = (
        formatted.select(*kept, F.posexplode(written_turns(F.col("formatted")))
                         .alias("turn", "written"))
        .withColumn("context_chars", header + F.coalesce(
            F.sum(F.length("written") + len(TURN_END) + 1).over(before), F.lit(0)))
        .where(turn_role(F.col("written")) == ASSISTANT)
        .withColumn("trainable_chars", F.length("written") - header)
        .withColumn("reply", turn_text(F.col("written"))))
    if with_context:
        examples = examples.withColumn(
            "context", F.substr("formatted", F.lit(1), F.col("context_chars").cast("int")))
    return examples.drop("written", "formatted")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and describe what was read.

    Per conversation: ``n_turns``; ``turns_sha256`` over role, line break, text,
    line break of every turn; ``loss_chars`` and ``loss_sha256`` of all
    trainable text in order; ``formatted_chars``.
    """
    formatted = format_conversations(turns)
    written = written_turns(F.col("formatted"))
    plain = F.transform(written, lambda t: F.concat(turn_role(t), F.lit("\n"), turn_text(t),
                                                    F.lit("\n")))
    whole = formatted.select("conv_id", "formatted", F.size(written).cast("long").alias("n_turns"),
                             F.sha2(F.array_join(plain, ""), 256).alias("turns_sha256"),
                             F.length("formatted").cast("long").alias("formatted_chars"))
    span = F.struct("context_chars", "trainable_chars")
    mask = (expand_examples(formatted).groupBy(F.col("conv_id").alias("of"))
            .agg(F.array_sort(F.collect_list(span)).alias("mask")))
    # The trainable text is what the mask shows of the formatted conversation.
    shown = F.transform("mask", lambda s: unescape(F.substr(
        "formatted", (s["context_chars"] + 1).cast("int"), s["trainable_chars"].cast("int"))))
    loss = F.coalesce(F.array_join(shown, ""), F.lit(""))
    return (whole.join(mask, whole.conv_id.eqNullSafe(mask.of), "left")
            .select("conv_id", "n_turns", "turns_sha256",
                    F.length(loss).cast("long").alias("loss_chars"),
                    F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars"))
