"""Chat records of many layouts as one marked text per conversation, with a loss mask.

The paths of a record's fields, hashed, are its fingerprint. It selects a declarative
mapping (``LAYOUTS``) that says where the turns, their roles and their texts lie. Only the
fields that a layout needs count, so ids, scores and other extras do not matter; of several
layouts that fit, the one with the most fields is taken. Tables
with one row per turn and JSON records of several layouts in one column both become the
same canonical turns, which one template marks.

The template writes each turn as ``<|turn|>role<|text|>text<|end|>``. Inside roles and
texts a backslash goes into every ``<|``, and one more into every ``<\\|`` and so on, so no
text can forge a mark and taking one backslash out restores it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns.

    With ``turns``, that array holds objects with the fields ``role`` and ``text``.
    Without it, and with ``fields``, each named field is a turn of the given role; fields
    of one role that follow each other make one turn. With neither, each row is a turn.
    """
    paths: tuple[str, ...]
    turns: str | None = None
    role: str = "role"
    text: str = "text"
    fields: tuple[tuple[str, str], ...] = ()


LAYOUTS = (
    Layout(("conv_id", "role", "text", "turn")),
    Layout(("messages", "messages.content", "messages.role"), turns="messages", text="content"),
    Layout(("conversations", "conversations.from", "conversations.value"), turns="conversations", role="from", text="value"),
    Layout(("prompt", "response"), fields=(("user", "prompt"), ("assistant", "response"))),
    Layout(("completion", "prompt"), fields=(("user", "prompt"), ("assistant", "completion"))),
    Layout(("instruction", "output"), fields=(("user", "instruction"), ("assistant", "output"))),
    Layout(("input", "instruction", "output"), fields=(("user", "instruction"), ("user", "input"), ("assistant", "output"))),
    Layout(("input", "instruction", "output", "system"),
           fields=(("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output"))),
)
# Names that sources use for the three roles.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def field_paths(kind: DataType, prefix: str = "") -> list[str]:
    """Dotted paths of all fields of a schema; arrays add no step of their own."""
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, prefix)
    if not isinstance(kind, StructType):
        return []
    return [p for f in kind.fields for p in (prefix + f.name, *field_paths(f.dataType, prefix + f.name + "."))]


def _fits(paths: Column, layout: Layout) -> Column:
    """Whether a record with ``paths`` has the fingerprint of ``layout``, its other fields left out."""
    needed = F.array_intersect(F.array(*[F.lit(p) for p in sorted(layout.paths)]), paths)
    return F.sha2(F.array_join(needed, "\n"), 256) == fingerprint(layout.paths)


def _json_paths(record: Column) -> Column:
    """The same paths for a JSON object in a text column: its keys and those of the objects
    in its arrays."""
    keys = F.json_object_keys(record)

    def below(key: Column) -> Column:
        inner = F.from_json(F.try_variant_get(F.try_parse_json(record), F.lit("$"), "map<string,string>")[key], "array<string>")
        return F.transform(F.array_distinct(F.flatten(F.transform(
            inner, lambda x: F.coalesce(F.json_object_keys(x), F.array().cast("array<string>"))))), lambda k: F.concat_ws(".", key, k))

    nested = F.flatten(F.transform(keys, lambda k: F.coalesce(below(k), F.array().cast("array<string>"))))
    return F.concat(keys, nested)


def turns_of_records(records: DataFrame, layouts=LAYOUTS) -> DataFrame:
    """Canonical turns (conv_id, turn, role, text) of JSON objects (conv_id, record).

    Records whose fingerprint no layout has, among them null and malformed ones, give one
    turn with a null role and the record as its text, so that none is lost.
    """
    record = F.col("record")
    turn = "array<struct<role:string,text:string>>"
    known = F.create_map(*[F.lit(x) for a, b in ROLE_NAMES.items() for x in (a, b)])
    made = F.array(F.struct(F.lit(None).cast("string").alias("role"), record.alias("text"))).cast(turn)
    for layout in sorted(layouts, key=lambda x: len(x.paths)):
        if layout.turns:
            rows = F.from_json(F.get_json_object(record, f"$.{layout.turns}"), f"array<struct<`{layout.role}`:string,`{layout.text}`:string>>")
            turns = _named(rows, layout, known)
        elif layout.fields:
            roles = list(dict.fromkeys(role for role, _ in layout.fields))
            turns = F.array(*[F.struct(F.lit(role).alias("role"), F.concat_ws("\n", *[
                F.nullif(F.get_json_object(record, f"$.{name}"), F.lit("")) for r, name in layout.fields if r == role]).alias("text"))
                for role in roles])
        else:
            continue
        made = F.when(_fits(F.col("_paths"), layout), turns.cast(turn)).otherwise(made)
    return (records.withColumn("_paths", _json_paths(record))
            .select("conv_id", F.posexplode(made).alias("turn", "t")).select("conv_id", F.col("turn").cast("long"), "t.role", "t.text"))


def _named(rows: Column, layout: Layout, known: Column) -> Column:
    return F.transform(rows, lambda x: F.struct(F.coalesce(known[x[layout.role]], x[layout.role]).alias("role"),
                                                x[layout.text].alias("text")))


def canonical_turns(table: DataFrame, layouts=LAYOUTS) -> DataFrame:
    """Canonical turns of any table a layout describes.

    A table whose columns include those of a layout of one row per turn is used as it is. A table
    with ``conv_id`` and a JSON column ``record`` is mapped record by record.
    """
    if "record" in table.columns:
        return turns_of_records(table.select("conv_id", "record"), layouts)
    own = set(field_paths(table.schema))
    for layout in layouts:
        if fingerprint(own & set(layout.paths)) == fingerprint(layout.paths) and not layout.turns and not layout.fields:
            return table.select("conv_id", "turn", "role", "text")
    raise ValueError(f"no layout for the fields {sorted(field_paths(table.schema))}")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_chats(turns: DataFrame, learn: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted text and loss_spans.

    ``loss_spans`` are the places (start, length in code points) of the texts whose role is
    ``learn``. Turns go by number, nulls first, ties by role and text; repeated rows are
    turns of their own. Null roles and texts count as empty; null ids form one conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    marked = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).select(
        "conv_id", F.row_number().over(order).alias("place"), (F.col("role") == learn).alias("learn"),
        F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT)).alias("head"), escape(F.col("text")).alias("body"))
    inside = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    length = F.char_length("head") + F.char_length("body") + len(END)
    placed = marked.withColumn("start", F.sum(length).over(inside) - F.char_length("body") - len(END))
    span = F.when(F.col("learn"), F.struct("start", F.char_length("body").alias("length")))
    return placed.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("place", F.concat("head", "body", F.lit(END)).alias("piece")))).alias("pieces"),
        F.array_sort(F.collect_list(span)).alias("loss_spans")).select(
            "conv_id", F.array_join("pieces.piece", "").alias("formatted"), "loss_spans")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted text was made from."""
    parts = F.split(formatted, r"<\|turn\|>", -1)

    def turn(part: Column) -> Column:
        halves = F.split(part, r"<\|text\|>", -1)
        return F.struct(unescape(halves[0]).alias("role"), unescape(F.regexp_replace(halves[1], r"<\|end\|>$", "")).alias("text"))

    return F.transform(F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def masked_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"].cast("int") + 1, s["length"]))), "")


def chat_digests(table: DataFrame) -> DataFrame:
    """Format every conversation and read back what the output holds: the number of turns,
    a digest of roles and texts, and the characters and digest of the text to learn from."""
    chats = format_chats(canonical_turns(table))
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (chats.withColumn("turns", read_turns(F.col("formatted")))
            .withColumn("loss", masked_text(F.col("formatted"), F.col("loss_spans")))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
                    F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars")))
