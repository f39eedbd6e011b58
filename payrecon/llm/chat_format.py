"""Bring chat records of any known layout into one training format.

A record's layout is recognized by a hash of its nested field names, leaving
out those that the layout does not use.  Each known layout has a declarative
mapping to canonical turns (role, text); the turns are then written with one
template that marks them and says which parts a model is trained on.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"


class Layout(NamedTuple):
    """``example`` has the layout's fields; ``turns`` is SQL over the variant
    column ``record`` giving the canonical turns."""

    name: str
    example: str
    turns: str


def _pair(user: str, assistant: str) -> str:
    return (f"array(named_struct('role', 'user', 'text', {user}),"
            f" named_struct('role', 'assistant', 'text', {assistant}))")


def _field(name: str) -> str:
    return f"coalesce(variant_get(record, '$.{name}', 'string'), '')"


LAYOUTS = (
    Layout("messages", '{"messages":[{"role":"","content":""}]}',
           "transform(variant_get(record, '$.messages', 'array<struct<role:string,content:string>>'),"
           " m -> named_struct('role', m.role, 'text', m.content))"),
    Layout("from_value", '{"conversations":[{"from":"","value":""}]}',
           "transform(variant_get(record, '$.conversations', 'array<struct<from:string,value:string>>'),"
           " m -> named_struct('role', CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant'"
           " ELSE m.from END, 'text', m.value))"),
    Layout("instruction_input", '{"instruction":"","input":"","output":""}',
           _pair(f"concat_ws('\\n\\n', {_field('instruction')}, nullif({_field('input')}, ''))",
                 _field("output"))),
    Layout("instruction", '{"instruction":"","output":""}', _pair(_field("instruction"), _field("output"))),
    Layout("prompt_completion", '{"prompt":"","completion":""}', _pair(_field("prompt"), _field("completion"))),
    Layout("prompt_response", '{"prompt":"","response":""}', _pair(_field("prompt"), _field("response"))),
)

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
# Marks of common chat templates.  Inside a text, each gets a backslash after
# its first character; marks that already have some get one more, so taking
# one away restores every text.
_REST = r"(?=\|im_(?:start|end)\|>|/?s>|/?INST\]|</?SYS>>)"
_ESCAPE = (r"([<\[])(\\*)" + _REST, r"$1\\$2")
_UNESCAPE = (r"([<\[])\\(\\*)" + _REST, r"$1$2")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, *map(F.lit, _ESCAPE))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, *map(F.lit, _UNESCAPE))


def field_paths(record: Column) -> Column:
    """Nested field names of a variant: its own, and those of the objects in
    its lists, as in ``messages.role`` (of the first object)."""
    names = lambda of: F.coalesce(F.map_keys(of), F.array().cast("array<string>"))
    fields = F.try_variant_get(record, "$", "map<string,variant>")
    inner = F.transform(F.map_entries(fields), lambda f: F.transform(
        names(F.try_variant_get(f["value"], "$[0]", "map<string,variant>")), lambda name: F.concat(f["key"], F.lit("."), name)))
    return F.concat(names(fields), F.flatten(F.coalesce(inner, F.array().cast("array<array<string>>"))))


def example_paths(example: str) -> list[str]:
    fields = json.loads(example)
    return sorted([*fields, *(f"{name}.{inner}" for name, value in fields.items() if isinstance(value, list) for inner in value[0])])


def canonical_turns(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Add ``layout`` and ``turns`` to rows with a variant column ``record``.

    The first layout all of whose fields the record has is taken; further fields
    do not matter.  Null roles and texts become empty.  Records of unknown
    layout, and null ones, keep a null layout and have no turns.
    """
    name, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for layout in reversed(layouts):
        needed = F.array(*map(F.lit, example_paths(layout.example)))
        same = F.xxhash64(F.array_intersect(needed, F.col("record_paths"))) == F.xxhash64(needed)
        name = F.when(same, layout.name).otherwise(name)
        turns = F.when(same, F.expr(layout.turns).cast(TURNS)).otherwise(turns)
    filled = F.transform(F.coalesce(turns, F.array().cast(TURNS)), lambda t: F.struct(
        F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))
    return (records.withColumn("record_paths", field_paths(F.col("record")))
            .withColumns({"layout": name, "turns": filled}).drop("record_paths"))


def format_chats(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Write each record's turns with the template.

    Adds ``layout``, ``formatted`` (the whole text) and ``segments``, its parts
    in order with ``loss`` true on assistant texts.
    """
    part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        part(F.concat(F.lit(OPEN), F.url_encode(t["role"]), F.lit("\n")), F.lit(False)),
        part(escape(t["text"]), t["role"] == "assistant"),
        part(F.lit(CLOSE + "\n"), F.lit(False)))))
    return (canonical_turns(records, layouts).withColumn("segments", segments).drop("turns")
            .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as they were before formatting."""
    pieces = F.split(formatted, r"<\|im_end\|>\n", -1)

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, "\n", 1)
        return F.struct(F.url_decode(F.replace(head, F.lit(OPEN), F.lit(""))).alias("role"),
                        unescape(F.substring(piece, F.length(head) + 2, F.length(piece))).alias("text"))

    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def loss_text(segments: Column) -> Column:
    """Everything a model is trained on, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]),
                                    lambda s: unescape(s["text"])), "")


def message_records(rows: DataFrame) -> DataFrame:
    """One record of the ``messages`` layout per conv_id from rows (conv_id,
    turn, role, text), in the order of turn, role and text; nulls come first
    and repeated rows are kept."""
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                   F.coalesce("text", F.lit("")).alias("content"))
    messages = F.transform(F.array_sort(F.collect_list(row)),
                           lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content")))
    return (rows.groupBy("conv_id").agg(messages.alias("messages"))
            .select("conv_id", F.to_variant_object(F.struct("messages")).alias("record")))


def chat_digests(rows: DataFrame) -> DataFrame:
    """Format conversations stored one turn per row and describe the outcome:
    turns and training text are read back from the formatted records."""
    turns = read_turns(F.col("formatted"))
    told = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (format_chats(message_records(rows))
            .select("conv_id", "layout", "formatted", turns.alias("read"),
                    loss_text(F.col("segments")).alias("loss"))
            .select("conv_id", F.size("read").cast("long").alias("n_turns"),
                    F.sha2(told, 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"),
                    F.sha2("loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars"), "layout"))
