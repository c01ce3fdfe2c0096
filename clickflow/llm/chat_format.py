"""Conversations as training texts: typed content parts, marked turns and a loss mask.

A turn's content is a list of parts: text, image, audio or document. Each part is visited in order:
texts are escaped, every other part leaves a placeholder, and its reference and the tokens it
will take go to a list in the order of the placeholders. A turn becomes::

    <|im_start|>role
    content<|im_end|>

Control strings inside texts and roles, those of other templates too, get a backslash after their first
character (or one more, if they have some), so no text can end a turn or forge one, and reading back gives
every text as it was. All of this is done by DataFrame functions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: What a line feed in a role becomes, since one ends the role.
ROLE_BREAK = "<|nl|>"
#: Strings that must not occur in formatted texts; the first covers all marks written ``<|name|>``.
CONTROLS = ("<|", "<s>", "</s>", "<<SYS>>", "[INST]", "[/INST]")
#: Tokens that a part takes for each of its units: image tiles, seconds of audio, pages.
TOKENS_PER_UNIT = {"image": 256.0, "audio": 25.0, "document": 700.0}
#: Parts of a turn; ``units`` counts as 1 if it is null, and a part of any other kind is text.
PARTS = "array<struct<kind:string,text:string,ref:string,units:double>>"
#: Roles whose texts are learnt.
LEARNT = ("assistant",)

_FIRSTS = "".join(sorted({re.escape(c[0]) for c in CONTROLS}))
_RESTS = "|".join(sorted({re.escape(c[1:]) for c in CONTROLS}))


def escaped(text: Column) -> Column:
    """``text`` without any control string; :func:`unescaped` takes it back."""
    return F.regexp_replace(text, rf"([{_FIRSTS}]\\*+)(?={_RESTS})", r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([{_FIRSTS}]\\*)\\(?={_RESTS})", "$1")


def text_part(text: Column) -> Column:
    """The content of a turn that is only a text."""
    part = F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).alias("ref"), F.lit(None).alias("units"))
    return F.array(part).cast(PARTS)


def _is_attachment(part: Column) -> Column:
    return F.coalesce(part["kind"].isin(*TOKENS_PER_UNIT), F.lit(False))


def _shown(part: Column) -> Column:
    """A part's text, or its placeholder."""
    return F.when(_is_attachment(part), F.concat(F.lit("<|"), part["kind"], F.lit("|>"))).otherwise(escaped(F.coalesce(part["text"], F.lit(""))))


def _attached(part: Column) -> Column:
    rate = F.element_at(F.create_map(*[F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair]), part["kind"])
    return F.struct(part["kind"].alias("kind"), part["ref"].alias("ref"),
                    F.ceil(F.coalesce(part["units"], F.lit(1.0)) * rate).cast("long").alias("tokens"))


def formatted_conversations(turns: DataFrame, learnt: tuple[str, ...] = LEARNT) -> DataFrame:
    """One row for each ``conv_id`` of ``turns(conv_id, turn, role, content)``, ``content`` being ``PARTS``.

    Returns ``conv_id``, ``formatted``, ``attachments`` (kind, ref and tokens, in the order of their placeholders) and
    ``loss``: for each learnt turn its number, where it starts in ``formatted``, and start and length of its content
    (code points, from 0). Turns follow each other by ``turn``, nulls first, ties by role and content; repeated rows
    stay. A null role, text or content is empty, a null ``conv_id`` is a conversation as well, and other columns are
    not read. A formatted conversation is one value, so it must stay below 2 GB.
    """
    content = F.coalesce("content", F.array().cast(PARTS))
    role = F.replace(escaped(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(ROLE_BREAK))
    rows = turns.select("conv_id", "turn", F.concat(F.lit(START), role, F.lit("\n")).alias("head"), F.array_join(F.transform(content, _shown), "").alias("body"),
                        F.transform(F.filter(content, _is_attachment), _attached).alias("attachments"), F.coalesce(F.col("role").isin(*learnt), F.lit(False)).alias("learn"))
    order = Window.partitionBy("conv_id").orderBy("turn", "head", "body", "attachments")
    long = F.length("head") + F.length("body") + len(END)
    rows = rows.withColumn("n", F.row_number().over(order) - 1).withColumn("at", F.coalesce(
        F.sum(long).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    span = F.struct(F.col("n").alias("turn"), F.col("at").alias("turn_start"), (F.col("at") + F.length("head")).alias("start"), F.length("body").cast("long").alias("length"))
    every = F.sort_array(F.collect_list(F.struct("n", F.concat("head", "body", F.lit(END)).alias("text"), "attachments")))
    return rows.groupBy("conv_id").agg(every.alias("every"), F.sort_array(F.collect_list(F.when(F.col("learn"), span))).alias("loss")).select(
        "conv_id", F.array_join("every.text", "").alias("formatted"), F.flatten("every.attachments").alias("attachments"), "loss")


def _blocks(formatted: Column) -> Column:
    """What follows each start mark, with the end mark."""
    blocks = F.split(formatted, re.escape(START), -1)
    return F.slice(blocks, 2, F.greatest(F.size(blocks) - 1, F.lit(0)))


def turns_of(formatted: Column) -> Column:
    """The turns of a formatted text as an array of role and text; attachments show as their placeholders."""
    def read(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        text = F.substr(block, F.length(role) + 2, F.length(block) - F.length(role) - 1 - len(END))
        return F.struct(unescaped(F.replace(role, F.lit(ROLE_BREAK), F.lit("\n"))).alias("role"), unescaped(text).alias("text"))
    return F.transform(_blocks(formatted), read)


def learnt_texts(formatted: Column, loss: Column) -> Column:
    """What lies under the loss mask, unescaped, as one text for each of its spans."""
    def read(span: Column, blocks: Column) -> Column:
        inside = span["start"] - span["turn_start"] - len(START)
        return unescaped(F.substr(F.get(blocks, span["turn"]), (inside + 1).cast("int"), span["length"].cast("int")))
    # The blocks travel through a list of one, so that they are split once and not for every span.
    return F.flatten(F.transform(F.array(_blocks(formatted)), lambda blocks: F.transform(loss, lambda span: read(span, blocks))))
