"""Bring chat data of different layouts into one, and write it as marked-up training text.

A row's layout is recognised by its fingerprint: a hash of the paths of its
filled fields.  Each layout is a declaration of where roles and texts lie, so a
new source needs an entry, not code.  The markup escapes control strings inside
texts reversibly, and the loss mask covers exactly the assistant's texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from loanlens.llm.text_columns import in_slices

START, END = "<|im_start|>", "<|im_end|>"


@dataclass(frozen=True)
class Layout:
    """Where a layout keeps its turns.

    ``fields`` (and the optional ones) name paths; ``turns`` is a list of (role,
    text path) for flat layouts.  ``role`` and ``text`` are paths whose values
    are the role and the text, inside the list ``items`` if there is one.
    """

    fields: tuple[str, ...]
    optional: tuple[str, ...] = ()
    turns: tuple[tuple[str, str], ...] = ()
    items: str = ""
    role: str = ""
    text: str = ""
    roles: dict[str, str] = field(default_factory=dict)


LAYOUTS = (
    Layout(("messages[].content", "messages[].role"), items="messages", role="role", text="content"),
    Layout(("conversations[].from", "conversations[].value"), items="conversations", role="from", text="value",
           roles={"human": "user", "gpt": "assistant"}),
    Layout(("prompt", "completion"), ("system",), turns=(("system", "system"), ("user", "prompt"), ("assistant", "completion"))),
    Layout(("instruction", "output"), ("input", "system"),
           turns=(("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output"))),
    Layout((), ("role", "text", "turn"), role="role", text="text"),
)


def field_paths(schema: StructType, within: str = "") -> dict[str, str]:
    """Each nested field path of a schema ("messages[].role"), with the top-level column it lies in."""
    found = {}
    for f in schema.fields:
        path, kind = within + f.name, f.dataType
        while isinstance(kind, ArrayType):
            path, kind = path + "[]", kind.elementType
        paths = field_paths(kind, path + ".") if isinstance(kind, StructType) else [path]
        found |= dict.fromkeys(paths, re.split(r"[\[.]", path)[0])
    return found


def fingerprint(paths: list[str]) -> Column:
    return F.xxhash64(F.lit("\n".join(sorted(paths))))


def turn(role: Column, text: Column) -> Column:
    return F.struct(*(F.coalesce(c.cast("string"), F.lit("")).alias(name) for c, name in ((role, "role"), (text, "text"))))


def listed_turns(layout: Layout) -> Column:
    """Turns of a layout that keeps them in a list, with its own role names replaced."""
    def role(item: Column) -> Column:
        found = item[layout.role]
        for own, name in layout.roles.items():
            found = F.when(item[layout.role] == own, F.lit(name)).otherwise(found)
        return found

    return F.transform(F.col(f"`{layout.items}`"), lambda item: turn(role(item), item[layout.text]))


def canonical_turns(records: DataFrame) -> Column:
    """The turns of each row as (role, text), whichever known layout the row has; null for an unknown one.

    In a table merged from several sources, the filled columns of a row decide:
    the first of LAYOUTS whose fields are all filled, or else the first with any.
    A null role or text counts as empty.
    """
    columns = field_paths(records.schema)
    usable = [x for x in LAYOUTS if set(x.fields) <= columns.keys() and (x.fields or {"role", "text"} <= columns.keys())]
    whole, partial = [], []
    for layout in usable:
        if layout.items:
            turns = listed_turns(layout)
        elif layout.turns:
            turns = F.array_compact(F.array(*(
                F.when(F.lit(path in layout.fields) | F.col(f"`{path}`").isNotNull(), turn(F.lit(role), F.col(f"`{path}`")))
                for role, path in layout.turns if path in columns)))
        else:
            turns = F.array(turn(F.col(layout.role), F.col(layout.text)))
        there = sorted(p for p in layout.fields + layout.optional if p in columns)
        filled = F.xxhash64(F.array_join(F.array_compact(F.array(*(F.when(F.col(f"`{columns[p]}`").isNotNull(), F.lit(p)) for p in there))), "\n"))
        least = 0 if not layout.fields and len(usable) == 1 else 1  # a wholly empty row is a turn only among turn rows
        prints = {some: fingerprint([*some]) for n in range(least, len(there) + 1) for some in combinations(there, n)}
        if layout.fields:
            whole.append((filled.isin(*(x for some, x in prints.items() if set(layout.fields) <= set(some))), turns))
        partial.append((filled.isin(*prints.values()), turns))
    found = F.lit(None).cast("array<struct<role: string, text: string>>")
    for matches, turns in reversed(whole + partial):
        found = F.when(matches, turns).otherwise(found)
    return found


def escaped(text: str) -> str:
    """``text`` without "<|": a backslash goes between the two, and one more where there are some already."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def write_chat(turns: list[dict]) -> dict:
    """The marked-up conversation and the spans (characters) of the assistant's texts in it."""
    parts, loss, at = [], [], 0
    for turn in turns:
        role = escaped(turn["role"]).replace("\\", "\\\\").replace("\n", "\\n")
        head, text = f"{START}{role}\n", escaped(turn["text"])
        if turn["role"] == "assistant":
            loss.append({"start": at + len(head), "stop": at + len(head) + len(text)})
        parts += head, text, END, "\n"
        at += len(head) + len(text) + len(END) + 1
    return {"text": "".join(parts), "loss": loss}


def read_chat(chat: dict) -> dict:
    """The turns of a marked-up conversation, and all text under its loss mask."""
    turns = []
    for part in chat["text"].split(START)[1:]:
        role, _, rest = part.partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)
        turns.append({"role": unescaped(role), "text": unescaped(rest[:-len(END) - 1])})
    return {"turns": turns, "loss_text": "".join(unescaped(chat["text"][s["start"]:s["stop"]]) for s in chat["loss"])}


CHAT = "struct<text: string, loss: array<struct<start: bigint, stop: bigint>>>"
READ = "struct<turns: array<struct<role: string, text: string>>, loss_text: string>"
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
_CHAT = pa.struct([("text", pa.string()), ("loss", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))])
_READ = pa.struct([("turns", _TURNS), ("loss_text", pa.string())])


def as_chat(turns: Column) -> Column:
    """Write an array of turns as a chat (text and loss spans)."""
    @F.arrow_udf(CHAT)
    def write(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from in_slices((write_chat(row.as_py() or []) for row in batch), lambda c: len(c["text"]),
                                 lambda rows: pa.array(rows, _CHAT))

    return write(turns)


def from_chat(chat: Column) -> Column:
    """Read a chat back: its turns, and the text under its loss mask."""
    @F.arrow_udf(READ)
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from in_slices((read_chat(row.as_py()) for row in batch), lambda c: len(c["loss_text"]) + 100,
                                 lambda rows: pa.array(rows, _READ))

    return read(chat)


def formatted_chats(records: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per conversation: the key, ``chat`` (text and loss spans) and ``unknown_rows``, its rows in no known layout.

    Rows that share a key are one conversation, in the order of their column
    ``turn`` if they have one; equal turns follow role, then text.  A null key is
    a key of its own.  A conversation is one text, so its rows meet in one task.
    """
    order = F.col("turn").cast("long") if "turn" in records.columns else F.lit(0)
    rows = records.select(F.col(f"`{key}`").alias(key), F.struct(order.alias("turn"), canonical_turns(records).alias("turns")).alias("row"))
    turns = F.flatten(F.transform(F.sort_array(F.collect_list("row")), lambda r: F.coalesce(r["turns"], F.array())))
    unknown = F.count_if(F.col("row.turns").isNull())
    return rows.groupBy(key).agg(turns.alias("turns"), unknown.alias("unknown_rows")).select(
        key, as_chat(F.col("turns")).alias("chat"), "unknown_rows")


def chat_digests(records: DataFrame, key: str = "conv_id") -> DataFrame:
    """Format ``records``, read the result back, and sum up per conversation what was read."""
    read = formatted_chats(records, key).select(key, F.length("chat.text").cast("long").alias("formatted_chars"), from_chat(F.col("chat")).alias("read"))
    lines = F.transform("read.turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        key, F.size("read.turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("read.loss_text").cast("long").alias("loss_chars"), F.sha2("read.loss_text", 256).alias("loss_sha256"),
        "formatted_chars")
