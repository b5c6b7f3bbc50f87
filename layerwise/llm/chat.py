"""Format conversations as training text, with placeholders for attachments.

A message is an array of typed parts. Parts are visited in order: text is copied,
with anything that reads like a control string escaped; an image, audio clip or
document leaves a placeholder such as ``<|image|>``, while its reference, its
place and the number of tokens the placeholder will expand to are recorded.

A turn reads ``<s>role``, a line feed, the content and ``</s>``. Control strings
in a text (``<s>``, ``</s>``, ``[INST]``, ``[/INST]`` and anything that opens with
``<|``) get an escape mark after their first character, so only the template marks
turns; :func:`read_chats` takes the marks out again.

Turns sort by number, then role and text, NULL first; repeated rows stay. NULL
roles and texts count as empty. Parts of an unknown type leave a placeholder of
that type with no tokens. A conversation is one row of output, so a single one
must fit a task's memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = "type string, text string, ref string, width int, height int, seconds double, pages int"
PARTS = f"array<struct<{PART.replace(' ', ':').replace(',:', ',')}>>"

PATCH_PIXELS = 28
TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 1024

_MARK = "␛"  # the symbol for escape; texts rarely hold it, and may
_CONTROL = r"<(?=/?s>|\|)|\[(?=/?INST\])"


def escape(text: Column) -> Column:
    """Break up control strings; the inverse of :func:`unescape`."""
    marked = F.replace(F.coalesce(text, F.lit("")), F.lit(_MARK), F.lit(f"{_MARK}e"))
    return F.regexp_replace(marked, f"({_CONTROL})", f"$1{_MARK}c")


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit(f"{_MARK}c"), F.lit("")), F.lit(f"{_MARK}e"), F.lit(_MARK))


def text_part(text: Column) -> Column:
    """A message that is one text."""
    part = F.struct(F.lit("text").alias("type"), text.alias("text"), *(
        F.lit(None).cast(kind).alias(name) for name, kind in (p.split() for p in PART.split(", ")[2:])
    ))
    return F.array(part)


def part_tokens(part: Column) -> Column:
    """How many tokens the placeholder of an attachment expands to."""
    patches = F.ceil(part["width"] / PATCH_PIXELS) * F.ceil(part["height"] / PATCH_PIXELS)
    tokens = (
        F.when(part["type"] == "image", patches)
        .when(part["type"] == "audio", F.ceil(part["seconds"] * TOKENS_PER_SECOND))
        .when(part["type"] == "document", part["pages"] * TOKENS_PER_PAGE)
    )
    return F.coalesce(tokens, F.lit(0)).cast("long")


def _content(parts: Column) -> Column:
    """Visit the parts of a message in order.

    Neighbouring texts are escaped as one, since a control string may span several.
    """
    is_text = lambda p: p["type"].eqNullSafe("text")
    placeholder = lambda p: F.concat(F.lit("<|"), F.regexp_replace(F.coalesce(p["type"], F.lit("")), r"\W", "_"), F.lit("|>"))
    visit = lambda seen, p: F.when(
        is_text(p), F.struct(seen["done"].alias("done"), F.concat(seen["text"], F.coalesce(p["text"], F.lit(""))).alias("text"))
    ).otherwise(F.struct(F.concat(seen["done"], escape(seen["text"]), placeholder(p)).alias("done"), F.lit("").alias("text")))
    start = F.struct(F.lit("").alias("done"), F.lit("").alias("text"))
    return F.aggregate(parts, start, visit, lambda seen: F.concat(seen["done"], escape(seen["text"])))


def format_chats(messages: DataFrame) -> DataFrame:
    """One row per ``conv_id`` from ``messages`` (``conv_id``, ``turn``, ``role``, ``parts``).

    Returns ``text``, the formatted conversation; ``loss``, the ``start`` (from 1)
    and ``length`` of each assistant content in it; and ``attachments`` with their
    ``turn`` (from 1), ``type``, ``ref`` and ``tokens``, in order.
    """
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit(f"{_MARK}n"))
    plain = messages.select("conv_id", F.struct(
        "turn", role.alias("role"), _content(F.coalesce("parts", F.array().cast(PARTS))).alias("content"),
        F.transform(F.filter(F.coalesce("parts", F.array().cast(PARTS)), lambda p: ~p["type"].eqNullSafe("text")), lambda p: F.struct(
            p["type"].alias("type"), p["ref"].alias("ref"), part_tokens(p).alias("tokens"))).alias("attached"),
    ).alias("message"))
    chats = plain.groupBy("conv_id").agg(F.sort_array(F.collect_list("message")).alias("turns"))
    whole = lambda m: F.concat(F.lit("<s>"), m["role"], F.lit("\n"), m["content"], F.lit("</s>"))
    # Start of each turn's content, by adding up the turns before it.
    step = lambda acc, m: F.struct(
        (acc["at"] + F.length(whole(m))).alias("at"),
        F.when(m["role"] == "assistant", F.concat(acc["loss"], F.array(F.struct(
            (acc["at"] + F.length(m["role"]) + 4).cast("int").alias("start"), F.length(m["content"]).alias("length")
        )))).otherwise(acc["loss"]).alias("loss"),
    )
    none = F.array().cast("array<struct<start:int,length:int>>")
    attached = F.flatten(F.transform("turns", lambda m, i: F.transform(m["attached"], lambda a: F.struct(
        (i + 1).alias("turn"), a["type"].alias("type"), a["ref"].alias("ref"), a["tokens"].alias("tokens")))))
    return chats.select(
        "conv_id",
        F.array_join(F.transform("turns", whole), "").alias("text"),
        F.aggregate("turns", F.struct(F.lit(1).alias("at"), none.alias("loss")), step)["loss"].alias("loss"),
        attached.alias("attachments"),
    )


def read_chats(chats: DataFrame) -> DataFrame:
    """Read formatted conversations back: ``conv_id``, ``turns`` (``role``, ``text``), ``loss_text`` and ``text``.

    ``loss_text`` joins what the loss covers. Placeholders stay as they are.
    """
    # Texts hold no bare mark, so the template's marks are the only ones to split at.
    bodies = F.filter(F.split("text", "</s>", -1), lambda t: t != "")
    turns = F.transform(bodies, lambda t: F.struct(
        unescape(F.replace(F.regexp_extract(t, r"^<s>([^\n]*)\n", 1), F.lit(f"{_MARK}n"), F.lit("\n"))).alias("role"),
        unescape(F.regexp_replace(t, r"^<s>[^\n]*\n", "")).alias("text"),
    ))
    loss = F.array_join(F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s["start"], s["length"]))), "")
    return chats.select("conv_id", turns.alias("turns"), loss.alias("loss_text"), "text")


def chat_digest(messages: DataFrame) -> DataFrame:
    """Format conversations of plain texts (``conv_id``, ``turn``, ``role``, ``text``) and digest what is read back.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn;
    ``loss_chars`` and ``loss_sha256`` cover the text that the loss sees.
    """
    chats = format_chats(messages.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_chats(chats).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
