"""Conversations as one text each, with marked turns, attachments and a loss mask.

A turn's content is a list of typed parts. Text parts stay text; image, audio and
document parts become placeholders in their place, and what they refer to is
recorded beside the text with the number of tokens that a model expands each
placeholder to. DataFrame functions only.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaptally.llm.tables import free_name

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

IMAGE_PATCH = 28  # pixels on each side that become one token
AUDIO_TOKENS_PER_SECOND = 25
DOCUMENT_TOKENS_PER_PAGE = 1_024

PARTS_TYPE = (
    "array<struct<type string, text string, reference string, width int, height int, seconds double, pages int>>"
)


@dataclass(frozen=True)
class Attachment:
    """How parts of one type appear in the text: their placeholder and its expanded length."""

    placeholder: str
    tokens: Callable[[Column], Column]


ATTACHMENTS = {
    "image": Attachment(
        "<|image|>", lambda part: F.ceil(part["width"] / IMAGE_PATCH) * F.ceil(part["height"] / IMAGE_PATCH)
    ),
    "audio": Attachment("<|audio|>", lambda part: F.ceil(part["seconds"] * AUDIO_TOKENS_PER_SECOND)),
    "document": Attachment("<|document|>", lambda part: part["pages"] * DOCUMENT_TOKENS_PER_PAGE),
}
OTHER = Attachment("<|file|>", lambda part: F.lit(None))

# Stands for a placeholder until the texts around it are escaped.
_MARK = "\x1a"


def text_part(text: Column) -> Column:
    """Content that is one text part."""
    empty = F.lit(None)
    names = ("reference", "width", "height", "seconds", "pages")
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), *(empty.alias(n) for n in names))).cast(
        PARTS_TYPE
    )


def escape(text: Column) -> Column:
    """``text`` without any ``<|``: each gets a backslash more than it had before the bar."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escape_role(role: Column) -> Column:
    for plain, escaped in (("\\", "\\s"), ("\n", "\\n"), ("|", "\\p")):
        role = F.replace(role, F.lit(plain), F.lit(escaped))
    return role


def _unescape_role(role: Column) -> Column:
    for escaped, plain in (("\\p", "|"), ("\\n", "\n"), ("\\s", "\\")):
        role = F.replace(role, F.lit(escaped), F.lit(plain))
    return role


def _visit(part: Column, on_text: Callable[[Column], Column], on_attachment: Callable[..., Column]) -> Column:
    """What the handler for the part's type makes of it; a part without a type is text."""
    found = F.when(part.isNull() | (F.coalesce(part["type"], F.lit("text")) == "text"), on_text(part))
    for name, kind in ATTACHMENTS.items():
        found = found.when(part["type"] == name, on_attachment(part, kind))
    return found.otherwise(on_attachment(part, OTHER))


def flatten_parts(parts: Column) -> Column:
    """The content as one escaped text with placeholders, in the order of the parts."""
    kinds = [*ATTACHMENTS.values(), OTHER]
    marks = {kind: f"{_MARK}{i + 1}" for i, kind in enumerate(kinds)}
    pieces = F.transform(
        parts,
        lambda part: _visit(
            part,
            lambda p: F.replace(F.coalesce(p["text"], F.lit("")), F.lit(_MARK), F.lit(f"{_MARK}0")),
            lambda p, kind: F.lit(marks[kind]),
        ),
    )
    # Escaped after joining, since a control string may begin in one text part and end in the next.
    text = escape(F.coalesce(F.array_join(pieces, ""), F.lit("")))
    for kind in kinds:
        text = F.replace(text, F.lit(marks[kind]), F.lit(kind.placeholder))
    return F.replace(text, F.lit(f"{_MARK}0"), F.lit(_MARK))


def list_attachments(parts: Column) -> Column:
    """Type, reference and expanded tokens of each part that is no text, in order."""
    records = F.transform(
        parts,
        lambda part: _visit(
            part,
            lambda p: F.lit(None),
            lambda p, kind: F.struct(
                p["type"].alias("type"), p["reference"].alias("reference"), kind.tokens(p).cast("long").alias("tokens")
            ),
        ),
    )
    return F.coalesce(F.filter(records, lambda r: r.isNotNull()), F.array())


def format_conversations(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    parts: str = "parts",
    trained: tuple[str, ...] = ("assistant",),
) -> DataFrame:
    """One row for each conversation of ``turns``, whose ``parts`` have type ``PARTS_TYPE``.

    Columns: the conversation's id; ``formatted``; ``loss``, an array with an
    entry for each turn of a ``trained`` role (``turn``, its number from 0;
    ``skip``, characters of the turn before the content; ``start``, those of the
    whole text; ``length``); ``attachments``, in the order of the placeholders
    (``turn``, ``type``, ``reference``, ``tokens``, null without a size); and
    ``attachment_tokens``, their sum.

    Turns are taken by ``turn``, nulls first; turns of equal number by role and
    content, and repeated rows stay. A null role, text or list of parts is
    empty; a part of an unknown type becomes ``<|file|>``. Rows without an id
    are one conversation. Control strings inside texts are escaped. Other
    columns are ignored, and an empty table gives no rows. A conversation is one
    training text, so it has to fit in one row (2 GB), however many turns it has.
    """
    name = free_name([], conversation)
    head = F.concat(F.lit(TURN_START), _escape_role(F.coalesce(F.col(f"`{role}`"), F.lit(""))), F.lit("\n"))
    rows = (
        turns.select(
            F.col(f"`{conversation}`").alias("id"),
            F.col(f"`{turn}`").alias("turn"),
            head.alias("head"),
            flatten_parts(F.col(f"`{parts}`")).alias("body"),
            F.coalesce(F.col(f"`{role}`").isin(*trained), F.lit(False)).alias("is_trained"),
            list_attachments(F.col(f"`{parts}`")).alias("attachments"),
        )
        .withColumn("skip", F.length("head").cast("long"))
        .withColumn("length", F.length("body").cast("long"))
    )
    in_order = Window.partitionBy("id").orderBy(F.col("turn").asc_nulls_first(), "head", "body")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    chars = F.col("skip") + F.col("length") + len(TURN_END)
    placed = rows.withColumn("at", F.row_number().over(in_order) - 1).withColumn(
        "start", F.coalesce(F.sum(chars).over(before), F.lit(0).cast("long")) + F.col("skip")
    )
    entry = F.struct("at", "head", "body", "is_trained", "skip", "start", "length", "attachments")
    listed = placed.groupBy("id").agg(F.array_sort(F.collect_list(entry)).alias("turns"))
    loss = F.transform(
        F.filter("turns", lambda t: t["is_trained"]),
        lambda t: F.struct(t["at"].alias("turn"), t["skip"], t["start"], t["length"]),
    )
    attachments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.transform(
                t["attachments"], lambda a: F.struct(t["at"].alias("turn"), a["type"], a["reference"], a["tokens"])
            ),
        )
    )
    return listed.select(
        F.col("id").alias(name),
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(TURN_END))), "").alias(
            "formatted"
        ),
        loss.alias("loss"),
        attachments.alias("attachments"),
    ).withColumn(
        "attachment_tokens",
        F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + F.coalesce(a["tokens"], F.lit(0))),
    )


def _split_turns(formatted: Column) -> Column:
    pieces = F.split(formatted, TURN_START.replace("|", r"\|"))
    return F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0)))


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation, with placeholders in the texts."""

    def read(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        skip = F.length(role) + 1
        text = F.substring(piece, skip + 1, F.length(piece) - skip - len(TURN_END))
        return F.struct(_unescape_role(role).alias("role"), unescape(text).alias("text"))

    return F.transform(_split_turns(formatted), read)


def read_loss(formatted: Column, loss: Column) -> Column:
    """The texts that a formatted conversation's loss mask covers, in order."""
    pieces = F.transform(_split_turns(formatted), lambda piece: F.concat(F.lit(TURN_START), piece))
    # One pass by turn: cutting spans out of the whole text would walk it again for each.
    covered = F.arrays_zip(
        F.transform(loss, lambda span: F.get(pieces, span["turn"])).alias("piece"), loss.alias("span")
    )
    return F.transform(
        covered,
        lambda c: unescape(F.substring(c["piece"], (c["span"]["skip"] + 1).cast("int"), c["span"]["length"].cast("int"))),
    )
