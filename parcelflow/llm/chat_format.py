"""Chat formatting: conversations of typed parts become one training text with a loss mask.

Every turn is ``<|im_start|>role``, a line end, its content, ``<|im_end|>`` and a line end.
A content is a list of typed parts. Text parts are escaped, so that no text can forge a
control string; image, audio and document parts become placeholders in their order, and each
is recorded with its reference and the tokens it takes once a model expands it.
Everything is built-in column functions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
PART_TYPE = "array<struct<kind:string,text:string,ref:string,units:int>>"

# Tokens that one unit of an attachment takes: an image tile, a second of audio, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 512}


def escape(text: Column) -> Column:
    """Put a backslash into ``<|`` (and one more where there are some), so no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Exact inverse of ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """A role ends at its line end, so line ends inside it are spelled out."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: Column) -> Column:
    kept = F.split(unescape(role), r"\\\\", -1)
    return F.array_join(F.transform(kept, lambda x: F.replace(x, F.lit("\\n"), F.lit("\n"))), "\\")


def text_part(text: Column) -> Column:
    """A content that is one text."""
    null = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), null.alias("ref"), null.alias("units"))).cast(
        PART_TYPE
    )


def _visit(part: Column, kinds: Mapping[str, int]) -> Column:
    """Text of one part: escaped text, or the placeholder of an attachment's kind."""
    shown = escape(F.coalesce(part["text"], F.lit("")))
    for kind in kinds:
        shown = F.when(part["kind"] == kind, F.lit(f"<|{kind}|>")).otherwise(shown)
    return shown


def format_conversations(
    turns: DataFrame,
    loss_role: str = "assistant",
    tokens_per_unit: Mapping[str, int] = TOKENS_PER_UNIT,
) -> DataFrame:
    """One row per conversation from rows of (conv_id, turn, role, parts).

    Returns conv_id; segments, the formatted text in pieces that are either all under the
    loss mask or not at all; attachments (kind, ref, tokens) in the order of their
    placeholders; and attachment_tokens. Turns are ordered by ``turn``, nulls first, and ties
    by role and content, so repeated turns stay and have a fixed order. A null role or text
    is empty; null parts are an empty content; parts of an unknown kind are shown as text.
    Rows with a null conv_id form one conversation. A conversation becomes one row, so it must
    fit in a task's memory.
    """
    parts = F.coalesce(F.col("parts").cast(PART_TYPE), F.array().cast(PART_TYPE))
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    spoken = turns.select("conv_id", F.struct(F.col("turn"), role.alias("role"), parts.alias("parts")).alias("_turn"))
    ordered = spoken.groupBy("conv_id").agg(F.sort_array(F.collect_list("_turn")).alias("_turns"))

    def segments(turn: Column) -> Column:
        head = F.concat(F.lit(TURN_START), _escape_role(turn["role"]), F.lit("\n"))
        body = F.array_join(F.transform(turn["parts"], lambda p: _visit(p, tokens_per_unit)), "")
        learned = turn["role"] == loss_role
        return F.array(
            F.struct(head.alias("text"), F.lit(False).alias("loss")),
            F.struct(body.alias("text"), learned.alias("loss")),
            F.struct(F.lit(TURN_END).alias("text"), F.lit(False).alias("loss")),
        )

    units = F.create_map(*[F.lit(x) for pair in tokens_per_unit.items() for x in pair]) if tokens_per_unit else None
    attached = F.filter(F.flatten(F.col("_turns.parts")), lambda p: p["kind"].isin(*tokens_per_unit))
    attachments = F.transform(
        attached,
        lambda p: F.struct(
            p["kind"].alias("kind"),
            p["ref"].alias("ref"),
            (F.coalesce(p["units"], F.lit(1)) * (units[p["kind"]] if units is not None else 1)).alias("tokens"),
        ),
    )
    shown = ordered.select(
        "conv_id",
        F.flatten(F.transform("_turns", segments)).alias("segments"),
        attachments.alias("attachments"),
    )
    total = F.aggregate("attachments", F.lit(0).cast("bigint"), lambda n, a: n + a["tokens"])
    return shown.withColumn("attachment_tokens", total)


def formatted_text(segments: Column) -> Column:
    """The whole formatted conversation."""
    return F.array_join(segments["text"], "")


def read_turns(formatted: Column) -> Column:
    """Turns (role, text) of a formatted conversation; attachments are read as their placeholders."""
    # The template begins with a turn's mark, so what stands before the first one is empty.
    blocks = F.filter(F.split(formatted, r"<\|im_start\|>", -1), lambda b, i: i > 0)
    return F.transform(
        blocks,
        lambda b: F.struct(
            _unescape_role(F.substring_index(b, "\n", 1)).alias("role"),
            unescape(
                F.substr(
                    b,
                    F.char_length(F.substring_index(b, "\n", 1)) + 2,
                    F.char_length(b) - F.char_length(F.substring_index(b, "\n", 1)) - 1 - len(TURN_END),
                )
            ).alias("text"),
        ),
    )


def masked_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of conversations, read back from their formatted form."""
    read = formatted.select(
        "conv_id", formatted_text(F.col("segments")).alias("_text"), masked_text(F.col("segments")).alias("_loss")
    ).withColumn("_turns", read_turns(F.col("_text")))
    said = F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("_turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(said, "").cast("binary"), 256).alias("turns_sha256"),
        F.char_length("_loss").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("_loss").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("_text").cast("bigint").alias("formatted_chars"),
    )
