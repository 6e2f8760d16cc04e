"""Formats conversations of typed content parts as training text with a loss mask.

Everything here is a column expression, so formatting stays inside the JVM.

A message's content is an array of parts. Text parts are written out with the
template's control strings escaped; image, audio and document parts become
placeholders, in order, and each adds an entry to the conversation's list of
attachments with the number of tokens its placeholder will expand to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART_TYPE = "struct<kind:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
TURN, CONTENT, END = "<|turn|>", "<|content|>", "<|end|>"

IMAGE_PATCH = 28
AUDIO_TOKENS_PER_SECOND = 25
ATTACHED = ("image", "audio", "document")
TOKENS_PER_PAGE = 800


def escape(text: Column) -> Column:
    """Text in which no control string can appear, nor begin or end; `unescape` gives it back."""
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def text_part(text: Column) -> Column:
    """A content of one text part; NULL counts as empty text."""
    empty = {name: F.lit(None) for name in ("uri", "width", "height", "seconds", "pages")}
    fields = {"kind": F.lit("text"), "text": F.coalesce(text, F.lit("")), **empty}
    return F.array(F.struct(*(value.alias(name) for name, value in fields.items())).cast(PART_TYPE))


def expanded_tokens(part: Column) -> Column:
    """Tokens that a part's placeholder stands for: image patches, audio frames or page tokens; at least 1."""
    patches = F.ceil(part["width"] / IMAGE_PATCH) * F.ceil(part["height"] / IMAGE_PATCH)
    tokens = (
        F.when(part["kind"] == "image", patches)
        .when(part["kind"] == "audio", F.ceil(part["seconds"] * AUDIO_TOKENS_PER_SECOND))
        .when(part["kind"] == "document", part["pages"] * TOKENS_PER_PAGE)
    )
    return F.greatest(F.coalesce(tokens, F.lit(1)), F.lit(1)).cast("long")


def _written(part: Column) -> Column:
    unknown = F.raise_error(F.concat(F.lit("unknown kind of content: "), part["kind"]))
    placeholder = F.when(part["kind"].isin(*ATTACHED), F.concat(F.lit("<|"), part["kind"], F.lit("|>"))).otherwise(unknown)
    return F.when(part["kind"] == "text", escape(F.coalesce(part["text"], F.lit("")))).otherwise(placeholder)


def format_conversations(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation from messages ``conv_id, turn, role, content``.

    `content` is an array of parts (``PART_TYPE``). Returns

    - ``formatted``: the turns in order of `turn`; equal turns in order of role
      and text; a NULL turn first, a NULL role as an empty one, and NULL parts,
      contents and parts of NULL kind as nothing,
    - ``loss_spans``: character ranges (``start`` from 0, ``length``) of the
      trained role's contents, without any of the template's control strings,
    - ``attachments``: ``kind, uri, n_tokens`` of the placeholders in order.

    Repeated rows are repeated turns. Other columns are not read. A part of any
    other kind than text, image, audio and document fails the job.
    """
    parts = F.filter(F.coalesce("content", F.array().cast(f"array<{PART_TYPE}>")), lambda part: part["kind"].isNotNull())
    attachments = F.transform(
        F.filter("parts", lambda part: part["kind"] != "text"),
        lambda part: F.struct(part["kind"].alias("kind"), part["uri"].alias("uri"), expanded_tokens(part).alias("n_tokens")),
    )
    head = F.concat(F.lit(TURN), escape(F.coalesce("role", F.lit(""))), F.lit(CONTENT))
    turns = messages.select("conv_id", "turn", "role", parts.alias("parts")).select(
        "conv_id", "turn", "role", head.alias("head"), F.array_join(F.transform("parts", _written), "").alias("body"),
        attachments.alias("attached"),
    )
    whole = F.length("head") + F.length("body") + len(END)
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    placed = turns.withColumn("place", F.row_number().over(order)).withColumn(
        "before", F.sum(whole).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - whole
    )
    span = F.struct((F.col("before") + F.length("head")).alias("start"), F.length("body").cast("long").alias("length"))
    gathered = placed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct(
            "place", F.concat("head", "body", F.lit(END)).alias("text"),
            F.when(F.col("role") == trained_role, span).alias("span"), F.col("attached"),
        ))).alias("turns")
    )
    return gathered.select(
        "conv_id",
        F.array_join("turns.text", "").alias("formatted"),
        F.filter("turns.span", lambda one: one.isNotNull()).alias("loss_spans"),
        F.flatten("turns.attached").alias("attachments"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role, text`` with escapes undone."""
    pieces = F.split(formatted, r"\Q" + END + r"\E", -1)
    turns = F.slice(pieces, F.lit(1), F.size(pieces) - 1)

    def turn(piece: Column) -> Column:
        halves = F.split(F.substring(piece, len(TURN) + 1, 2**31 - 1), r"\Q" + CONTENT + r"\E", 2)
        return F.struct(unescape(halves[0]).alias("role"), unescape(halves[1]).alias("text"))

    return F.transform(turns, turn)


def masked_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, in order, with escapes undone."""
    pieces = F.transform(spans, lambda span: unescape(F.substring(formatted, (span["start"] + 1).cast("int"), span["length"].cast("int"))))
    return F.array_join(pieces, "")
