"""Chat data of any known layout, as one training text with a loss mask.

Rows come in layouts such as prompt and completion, instruction and output, or
a list of messages. The paths of the fields that a row fills in, hashed, are its
fingerprint, and the fingerprint selects a mapping to canonical turns of role
and text. Turns are then written as

    <|im_start|>role
    text<|im_end|>

where control strings inside a text are escaped, so that the text can be read
back exactly. Everything is DataFrame and SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


@dataclass(frozen=True)
class Layout:
    """The filled-in field paths of a layout, and SQL for its turns (role, text)."""

    paths: tuple[str, ...]
    turns: str


def _turns(*parts: tuple[str, str]) -> str:
    return "array(" + ", ".join(f"struct('{role}' as role, {text} as text)" for role, text in parts) + ")"


LAYOUTS = [
    Layout(("messages[].content", "messages[].role"), "transform(messages, m -> struct(m.role as role, m.content as text))"),
    Layout(("conversations[].from", "conversations[].value"), "transform(conversations, m -> struct(case m.`from` when 'human' then 'user' when 'gpt' then 'assistant' else m.`from` end as role, m.value as text))"),
    Layout(("completion", "prompt"), _turns(("user", "prompt"), ("assistant", "completion"))),
    Layout(("prompt", "response"), _turns(("user", "prompt"), ("assistant", "response"))),
    Layout(("instruction", "output"), _turns(("user", "instruction"), ("assistant", "output"))),
    Layout(("input", "instruction", "output"), _turns(("user", "concat(instruction, '\\n\\n', input)"), ("assistant", "output"))),
    Layout(("question", "response", "system_prompt"), _turns(("system", "system_prompt"), ("user", "question"), ("assistant", "response"))),
]


def field_paths(kind: T.DataType, path: str = "") -> list[str]:
    """Paths of the leaf fields of a type; ``[]`` stands for the entries of an array."""
    if isinstance(kind, T.StructType):
        return [p for f in kind.fields for p in field_paths(f.dataType, f"{path}.{f.name}" if path else f.name)]
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{path}[]")
    return [path]


def fingerprint(paths: tuple[str, ...] | list[str]) -> Column:
    """The hash of a set of field paths."""
    return F.xxhash64(F.lit("\n".join(sorted(paths))))


def row_fingerprint(df: DataFrame, ignored: tuple[str, ...] = ()) -> Column:
    """The hash of the field paths that a row fills in, apart from the ``ignored`` columns."""
    filled = []
    for path in sorted(p for f in df.schema.fields if f.name not in ignored for p in field_paths(f.dataType, f.name)):
        holder = ".".join(f"`{part}`" for part in path.split("[]")[0].split("."))
        filled.append(F.when(F.col(holder).isNotNull(), F.lit(path)))
    return F.xxhash64(F.array_join(F.array(*filled), "\n")) if filled else F.xxhash64(F.lit(""))


def canonical_turns(df: DataFrame, key: str, layouts: list[Layout] = LAYOUTS) -> DataFrame:
    """(key, turns) of each row; turns is null where no layout fits.

    ``df`` may hold rows of several layouts, as reading JSON of mixed layouts
    gives them. A null role or text in a turn becomes empty.
    """
    names = {p.split("[]")[0].split(".")[0] for layout in layouts for p in layout.paths}
    rows = df.select(key, *[c for c in df.columns if c in names and c != key])
    known = [x for x in layouts if {*x.paths} <= {*field_paths(rows.schema)}]
    turns = F.lit(None).cast("array<struct<role:string,text:string>>")
    print_of_row = row_fingerprint(rows, (key,))
    for layout in known:
        clean = f"transform({layout.turns}, t -> struct(coalesce(string(t.role), '') as role, coalesce(string(t.text), '') as text))"
        turns = F.when(print_of_row == fingerprint(layout.paths), F.expr(clean)).otherwise(turns)
    return rows.select(key, turns.alias("turns"))


def escape(text: Column) -> Column:
    """Put one more backslash between each ``<`` and ``|`` that would open a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_turns(conversations: DataFrame, key: str) -> DataFrame:
    """(key, formatted, loss): the training text, and the spans to learn from.

    ``loss`` lists (start, length) in characters, from 1, of the assistant's
    texts. Roles are URL-encoded, which leaves plain names as they are.
    """
    safe = conversations.select(
        key, F.transform("turns", lambda t: F.struct(F.url_encode(t["role"]).alias("role"), escape(t["text"]).alias("text"))).alias("turns")
    )
    formatted = F.array_join(F.transform("turns", lambda t: F.concat(F.lit(START), t["role"], F.lit("\n"), t["text"], F.lit(END + "\n"))), "")
    spans = F.aggregate(
        "turns",
        F.struct(F.lit(1).alias("at"), F.expr("cast(array() as array<struct<start:int,length:int>>)").alias("spans")),
        lambda a, t: F.struct(
            (a["at"] + F.length(t["role"]) + F.length(t["text"]) + F.lit(len(START) + len(END) + 2)).alias("at"),
            F.when(
                t["role"] == LEARNED_ROLE,
                F.concat(
                    a["spans"],
                    F.array(F.struct((a["at"] + F.lit(len(START) + 1) + F.length(t["role"])).alias("start"), F.length(t["text"]).alias("length"))),
                ),
            ).otherwise(a["spans"]).alias("spans"),
        ),
        lambda a: a["spans"],
    )
    return safe.select(key, formatted.alias("formatted"), spans.alias("loss"))


def read_turns(formatted: Column | str) -> Column:
    """The turns (role, text) of a formatted conversation."""
    formatted = F.col(formatted) if isinstance(formatted, str) else formatted
    pieces = F.filter(F.split(formatted, r"<\|im_start\|>", -1), lambda p: p != "")

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        begin = F.length(role) + 2
        text = F.substring(piece, begin, F.length(piece) - begin - F.lit(len(END)))
        return F.struct(F.url_decode(role).alias("role"), unescape(text).alias("text"))

    return F.transform(pieces, turn)


def gather_turns(rows: DataFrame) -> DataFrame:
    """(conv_id, messages) from rows by turn: conv_id, turn, role and text.

    Turns are ordered by number, a missing number first, then by role and text;
    repeated rows stay. One conversation is one training text, so its turns meet.
    """
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", F.col("text").alias("content"))))
    return rows.groupBy("conv_id").agg(
        F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["content"].alias("content"))).alias("messages")
    )


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations given by turn, and describe them as read back.

    Returns conv_id, n_turns, turns_sha256 (of role and text, each followed by a
    line feed), loss_chars and loss_sha256 (of what the loss mask covers, without
    escapes) and formatted_chars.
    """
    formatted = format_turns(canonical_turns(gather_turns(rows), "conv_id"), "conv_id")
    learned = F.array_join(
        F.transform("loss", lambda s: unescape(F.substring(F.col("formatted"), s["start"], s["length"]))), ""
    )
    read = formatted.select("conv_id", "formatted", read_turns("formatted").alias("turns"), learned.alias("learned"))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
