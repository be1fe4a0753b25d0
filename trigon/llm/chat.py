"""Chat records of different layouts brought into one form and rendered for training.

A layout is recognised by its schema: the nested field paths that a mapping needs are
hashed, and the mapping whose hash equals that of the same paths in the data applies.
Mappings are plain SQL expressions, so a new layout is one more entry in ``LAYOUTS``.
All layouts become an array of turns with a role and a text.

The template writes a turn as ``<|im_start|>role``, a line feed, the text, ``<|im_end|>``
and a line feed. Texts and roles may hold these control strings themselves. A backslash
therefore precedes every backslash and every ``|`` after ``<`` (and a line feed in a role
becomes a backslash and ``n``), so no control string but the template's own is left, and
``unescape`` restores the original exactly.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

START, END = "<|im_start|>", "<|im_end|>"


@dataclass(frozen=True)
class Layout:
    """Field paths that a layout must have, and the SQL expression that makes its turns."""

    paths: tuple[str, ...]
    turns: str


def _turn(role: str, text: str) -> str:
    return f"named_struct('role', {role}, 'text', cast({text} as string))"


#: Tried in this order; a row follows the first that it has a value for.
LAYOUTS = {
    "messages": Layout(
        ("messages[].content", "messages[].role"),
        f"transform(messages, m -> {_turn('m.role', 'm.content')})",
    ),
    "conversations": Layout(
        ("conversations[].from", "conversations[].value"),
        "transform(conversations, m -> "
        + _turn("CASE m.`from` WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.`from` END", "m.value")
        + ")",
    ),
    "instruction": Layout(
        ("input", "instruction", "output"),
        "array("
        + _turn("'user'", "concat_ws('\\n\\n', instruction, CASE WHEN input != '' THEN input END)")
        + f", {_turn("'assistant'", 'output')})",
    ),
    "prompt": Layout(
        ("completion", "prompt"),
        f"array({_turn("'user'", 'prompt')}, {_turn("'assistant'", 'completion')})",
    ),
}


def field_paths(kind: DataType, at: str = "") -> set[str]:
    """Dotted paths of all fields, at every depth; ``[]`` marks an array's elements."""
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, f"{at}[]")
    if isinstance(kind, StructType):
        return {p for f in kind.fields for p in field_paths(f.dataType, f"{at}.{f.name}".lstrip("."))}
    return {at}


def fingerprint(paths: set[str]) -> str:
    """A hash of field paths that doesn't depend on their order."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def recognise(schema: StructType) -> list[str]:
    """The names of the layouts whose fields ``schema`` has; columns that a layout doesn't use don't matter."""
    have = field_paths(schema)
    found = [name for name, layout in LAYOUTS.items() if fingerprint(have & set(layout.paths)) == fingerprint(set(layout.paths))]
    if not found:
        raise ValueError(f"no chat layout has the fields {sorted(have)}")
    return found


def canonical_turns(df: DataFrame) -> DataFrame:
    """``df`` with a column ``turns``: an array of (role, text), whatever layout each row follows.

    A table may mix layouts. A row follows the first one that it has a value for, in the order of
    ``LAYOUTS``; without any value it has no turns. A null role or text becomes empty. Other columns
    stay; an earlier column ``turns`` is replaced.
    """
    turns = F
    for name in recognise(df.schema):
        columns = sorted({path.split("[")[0] for path in LAYOUTS[name].paths})
        turns = turns.when(F.coalesce(*[F.when(F.col(c).isNotNull(), F.lit(True)) for c in columns]), F.expr(LAYOUTS[name].turns))
    filled = lambda t: F.struct(*[F.coalesce(t[c], F.lit("")).alias(c) for c in ("role", "text")])
    return df.withColumn("turns", F.transform(F.coalesce(turns, F.expr("array()")), filled))


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """The exact inverse of ``escape``, for roles too: between doubled backslashes, single ones mark ``|`` or ``n``."""
    plain = lambda s: F.replace(F.replace(s, F.lit("\\|"), F.lit("|")), F.lit("\\n"), F.lit("\n"))
    return F.array_join(F.transform(F.split(text, r"\\\\"), plain), "\\")


def render(df: DataFrame, learn: str = "assistant") -> DataFrame:
    """``df`` (with ``turns``) with ``pieces`` and ``formatted`` added.

    ``formatted`` is the conversation in the template. ``pieces`` is the same text cut into
    (text, loss) where the loss mask changes: it covers exactly the texts of the role
    ``learn``. No turns give an empty text.
    """
    role = lambda t: F.replace(escape(t["role"]), F.lit("\n"), F.lit("\\n"))
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    turn = lambda t: F.array(
        piece(F.concat(F.lit(START), role(t), F.lit("\n")), F.lit(False)),
        piece(escape(t["text"]), t["role"] == F.lit(learn)),
        piece(F.lit(f"{END}\n"), F.lit(False)),
    )
    cut = df.withColumn("pieces", F.flatten(F.transform("turns", turn)))
    return cut.withColumn("formatted", F.array_join(F.transform("pieces", lambda p: p["text"]), ""))


def parse(formatted: Column) -> Column:
    """The turns that a formatted text holds."""
    def turn(part: Column) -> Column:
        body = F.substring_index(part, END, 1)
        role = F.substring_index(body, "\n", 1)
        return F.struct(unescape(role).alias("role"), unescape(F.substring(body, F.length(role) + 2, F.length(body))).alias("text"))

    parts = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def learned_text(pieces: Column) -> Column:
    """All text under the loss mask, in its original form."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["loss"]), lambda p: unescape(p["text"])), "")


def conversations_from_rows(rows: DataFrame) -> DataFrame:
    """Rows of (conv_id, turn, role, text) gathered into one ``messages`` record per conversation.

    Turns are in the order of ``turn``, nulls first; rows that tie are ordered by role and
    text, and repeated rows stay repeated turns.
    """
    message = F.struct("turn", "role", F.col("text").alias("content"))
    return (
        rows.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(message)).alias("m"))
        .select("conv_id", F.transform("m", lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content"))).alias("messages"))
    )


def format_conversations(rows: DataFrame) -> DataFrame:
    """Formats conversations given as one row per turn, and sums up what the output says.

    Returns conv_id, n_turns, turns_sha256 (of role, text and line feeds, as parsed from
    the formatted text), loss_chars and loss_sha256 (of all text under the loss mask),
    formatted_chars and the formatted text itself.
    """
    done = render(canonical_turns(conversations_from_rows(rows)))
    read = done.select("conv_id", "formatted", parse(F.col("formatted")).alias("turns"), learned_text(F.col("pieces")).alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "formatted",
    )
