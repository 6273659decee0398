"""Chat formatting: mixed conversation layouts to one canonical list of turns and one template.

A table's layout is recognised by its *fingerprint*, a hash of its nested field
paths. Each known fingerprint selects a declarative mapping (which paths hold
the roles and texts), so a new source needs a new entry in ``LAYOUTS`` and no new
code. Everything is built from DataFrame functions.

The template marks each turn as ``<|im_start|>role\\ntext<|im_end|>\\n``. A control
string inside a text is escaped reversibly: every ``<|`` gets a backslash after
its ``<``, and ``<\\|``, ``<\\\\|`` ... get one more, so that text never closes or
opens a turn and every text can be read back exactly.

Defined cases: null roles and texts count as empty; a null list of messages has
no turns; repeated rows stay repeated turns; turns with equal numbers follow role
and text; columns outside the recognised paths are ignored. A conversation is one
string, so all its turns meet in one row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>"
LOSS_ROLE = "assistant"
#: Role names of other layouts and what they are called here.
ROLE_ALIASES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


@dataclass(frozen=True)
class Layout:
    """Where a layout keeps its turns.

    ``fields`` maps paths of single texts to their roles, in turn order. ``items`` is the
    path of a list of messages, ``role`` and ``text`` are names inside each message.
    With neither, every row is one turn, ordered by ``order``.
    """

    fields: tuple[tuple[str, str], ...] = ()
    items: str = ""
    role: str = ""
    text: str = ""
    order: str = ""

    def paths(self) -> list[str]:
        if self.fields:
            return [path for path, _ in self.fields]
        prefix = f"{self.items}[]." if self.items else ""
        return [prefix + name for name in (self.role, self.text, self.order) if name]


LAYOUTS = (
    Layout(role="role", text="text", order="turn"),
    Layout(items="messages", role="role", text="content"),
    Layout(items="conversations", role="from", text="value"),
    Layout(fields=(("prompt", "user"), ("response", "assistant"))),
    Layout(fields=(("prompt", "user"), ("completion", "assistant"))),
    Layout(fields=(("question", "user"), ("answer", "assistant"))),
    Layout(fields=(("instruction", "user"), ("output", "assistant"))),
    Layout(fields=(("instruction", "user"), ("input", "user"), ("output", "assistant"))),
    Layout(fields=(("system", "system"), ("instruction", "user"), ("output", "assistant"))),
)


def field_paths(kind: T.DataType, at: str = "") -> Iterator[str]:
    """Paths of all leaf fields, such as ``messages[].role``."""
    if isinstance(kind, T.StructType):
        for field in kind:
            yield from field_paths(field.dataType, f"{at}.{field.name}" if at else field.name)
    elif isinstance(kind, T.ArrayType):
        yield from field_paths(kind.elementType, f"{at}[]")
    else:
        yield at


def fingerprint(paths: list[str]) -> str:
    """A hash of a set of field paths; their order doesn't count."""
    return hashlib.sha256("\n".join(sorted(set(paths))).encode()).hexdigest()


def recognise(schema: T.StructType, layouts: tuple[Layout, ...] = LAYOUTS) -> Layout:
    """The layout whose fingerprint the schema has, once paths that no layout names are left out.

    Where further columns belong to another layout, it is the one with most fields of those that are there whole.
    """
    known, paths = {path for layout in layouts for path in layout.paths()}, set(field_paths(schema))
    by_print = {fingerprint(layout.paths()): layout for layout in layouts}
    whole = sorted((layout.paths() for layout in layouts if paths.issuperset(layout.paths())), key=lambda own: -len(set(own)))
    for own in (paths & known, *whole):
        if fingerprint(list(own)) in by_print:
            return by_print[fingerprint(list(own))]
    raise ValueError(f"no mapping for the layout with the fields {sorted(paths)}")


def _turn(role: Column, text: Column) -> Column:
    name = F.coalesce(role, F.lit(""))
    for alias, canonical in ROLE_ALIASES.items():
        name = F.when(name == alias, canonical).otherwise(name)
    return F.struct(name.alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def canonical_turns(df: DataFrame, id_col: str, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``id_col`` and ``turns`` (array of role and text) for any recognised layout."""
    layout = recognise(df.schema, layouts)
    if layout.fields:
        turns = F.array(*[_turn(F.lit(role), F.col(path)) for path, role in layout.fields])
        if len({role for _, role in layout.fields}) < len(layout.fields):  # an optional second input
            turns = F.filter(turns, lambda t: t["text"] != "")
        return df.select(id_col, turns.alias("turns"))
    if layout.items:
        turns = F.transform(F.col(layout.items), lambda m: _turn(m[layout.role], m[layout.text]))
        return df.select(id_col, F.coalesce(turns, F.array().cast("array<struct<role:string,text:string>>")).alias("turns"))
    turn = _turn(F.col(layout.role), F.col(layout.text))
    rows = F.sort_array(F.collect_list(F.struct(F.col(layout.order).alias("at"), turn.alias("said"))))
    return df.groupBy(id_col).agg(rows.alias("rows")).select(id_col, F.col("rows.said").alias("turns"))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """Roles also keep line breaks out of the header line."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: Column) -> Column:
    """Backslash pairs are set aside while ``\\n`` is turned back into a line break."""
    parts = F.split(unescape(role), r"\\\\", -1)
    return F.array_join(F.transform(parts, lambda p: F.replace(p, F.lit("\\n"), F.lit("\n"))), "\\")


def format_turns(df: DataFrame) -> DataFrame:
    """Adds ``segments`` (array of text and loss) and ``formatted``, their concatenation.

    The loss mask covers exactly the texts of assistant turns. Columns of these names are replaced.
    """
    def pieces(turn: Column) -> Column:
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            piece(F.concat(F.lit(START), _escape_role(turn["role"]), F.lit("\n")), F.lit(False)),
            piece(escape(turn["text"]), turn["role"] == LOSS_ROLE),
            piece(F.lit(f"{END}\n"), F.lit(False)),
        )

    out = df.withColumn("segments", F.flatten(F.transform("turns", pieces)))
    return out.withColumn("formatted", F.array_join(F.col("segments.text"), ""))


def read_turns(formatted: Column) -> Column:
    """The turns (role and text) that a formatted conversation holds."""
    def parse(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        skip = F.char_length(role) + 1
        text = F.substring(piece, skip + 1, F.char_length(piece) - skip - len(END) - 1)
        return F.struct(_unescape_role(role).alias("role"), unescape(text).alias("text"))

    pieces = F.split(formatted, r"<\|im_start\|>", -1)
    return F.transform(F.slice(pieces, 2, F.size(pieces)), parse)


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def conversation_digests(conversations: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Formats whole conversations and digests what can be read back from the result."""
    out = format_turns(canonical_turns(conversations, id_col))
    turns = read_turns(F.col("formatted"))
    said = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = loss_text(F.col("segments"))
    return out.select(
        id_col,
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
