"""Chat formatting of conversations made of typed content parts.

Every turn becomes `<turn>role<text>content</turn>`.  A text part is written
with `<` and the backslash escaped, so that no text can look like a marker;
images, audio and documents become placeholders such as `<@image>`, in order,
while their references and the tokens they expand to are recorded beside the
text.  Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<turn>", "<text>", "</turn>"
#: Tokens that an attachment expands to per unit of its size: image tiles, seconds of audio, document pages.
TOKENS_PER_UNIT = {"image": 256.0, "audio": 25.0, "document": 600.0}
PART = "struct<kind:string,text:string,ref:string,size:double>"


def escaped(text: Column) -> Column:
    """Text without `<`; NULL becomes empty."""
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\b")), F.lit("<"), F.lit("\\l"))


def unescaped(text: Column) -> Column:
    """The inverse of escaped; every backslash in escaped text begins `\\b` or `\\l`."""
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\b"), F.lit("\\"))


def text_part(text: Column) -> Column:
    """A parts column holding one text."""
    missing = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), missing.alias("ref"), missing.alias("size")).cast(PART))


def _is_text(part: Column) -> Column:
    return F.coalesce(part["kind"], F.lit("text")) == "text"


def _expanded(part: Column, tokens_per_unit: Mapping[str, float]) -> Column:
    rate = F.lit(0.0)
    for kind, tokens in tokens_per_unit.items():
        rate = F.when(part["kind"] == kind, F.lit(tokens)).otherwise(rate)
    return F.ceil(F.coalesce(part["size"], F.lit(1.0)) * rate).cast("bigint")


def format_conversations(
    turns: DataFrame, learned_role: str = "assistant", tokens_per_unit: Mapping[str, float] = TOKENS_PER_UNIT
) -> DataFrame:
    """One formatted conversation per conv_id.

    turns has conv_id, turn (its order), role and parts (an array of PART);
    other columns are ignored.  Returns conv_id, formatted, loss_spans (start
    and length, in characters of `formatted`, of the contents of the learned
    role, in order), attachments (kind, ref and tokens of each placeholder, in
    order) and attachment_tokens.  A part of NULL kind is text; an attachment
    without a size counts as one unit, and one of a kind without a rate as no
    tokens.  NULL texts, roles and parts are empty.  Turns of equal number
    are ordered by role and text, repeated rows are turns of their own, and
    turns without a conv_id form one conversation.

    A conversation is one value in the result, so its turns meet in one task;
    the offsets are a running sum over that same partitioning.
    """
    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    content = F.array_join(
        F.transform(parts, lambda p: F.when(_is_text(p), escaped(p["text"])).otherwise(F.concat(F.lit("<@"), escaped(p["kind"]), F.lit(">")))),
        "",
    )
    attached = F.transform(
        F.filter(parts, lambda p: ~_is_text(p)),
        lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), _expanded(p, tokens_per_unit).alias("tokens")),
    )
    written = turns.select(
        "conv_id", "turn", escaped(F.col("role")).alias("role"), content.alias("content"), attached.alias("attached"),
        (F.col("role") == learned_role).alias("learned"),
    )
    head = F.length("role") + len(TURN + TEXT)
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "content")
    before = F.sum(head + F.length("content") + len(END)).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    placed = written.select(
        "conv_id",
        F.struct(
            F.row_number().over(in_order).alias("number"),
            F.concat(F.lit(TURN), "role", F.lit(TEXT), "content", F.lit(END)).alias("text"),
            F.when(F.col("learned"), F.struct((F.coalesce(before, F.lit(0)) + head).alias("start"), F.length("content").alias("length"))).alias("span"),
            "attached",
        ).alias("t"),
    )
    collected = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    return collected.select(
        "conv_id",
        F.array_join("t.text", "").alias("formatted"),
        F.array_compact("t.span").alias("loss_spans"),
        F.flatten("t.attached").alias("attachments"),
        F.aggregate(F.flatten("t.attached"), F.lit(0).cast("bigint"), lambda total, a: total + a["tokens"]).alias("attachment_tokens"),
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """What a training job reads from formatted conversations.

    Returns conv_id, n_turns, turns_text (role, line break, text and line
    break per turn, unescaped), loss_text (all text under the loss spans,
    unescaped) and formatted_chars.
    """
    text = F.col("formatted")
    lines = F.replace(F.replace(F.replace(text, F.lit(TURN)), F.lit(TEXT), F.lit("\n")), F.lit(END), F.lit("\n"))
    learned = F.array_join(F.transform("loss_spans", lambda s: F.substring(text, s["start"].cast("int") + 1, s["length"])), "")
    return formatted.select(
        "conv_id",
        ((F.length(text) - F.length(F.replace(text, F.lit(END)))) / len(END)).cast("bigint").alias("n_turns"),
        unescaped(lines).alias("turns_text"),
        unescaped(learned).alias("loss_text"),
        F.length(text).cast("bigint").alias("formatted_chars"),
    )
