"""Turn chat data of different layouts into one training text per conversation.

Datasets store conversations as message lists, prompt and completion pairs,
instructions or one row per turn.  The nested field paths of a record are
hashed to a fingerprint, the fingerprint selects a declarative mapping to
(role, text) turns, and one template writes the turns.  Control strings that
occur inside a text are escaped reversibly, so the turns can be read back.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"
# Control strings inside a text and what stands for them.  The backslash comes
# first when escaping and last when reading back.
ESCAPES = (("\\", "\\b"), ("###", "\\h"), ("</turn>", "\\e"))
ROLE_ESCAPES = (*ESCAPES, (":", "\\c"))
TRAINED_ROLE = "assistant"


@dataclass(frozen=True)
class Layout:
    """Where a layout keeps its turns.

    ``fixed`` lists (role, paths): one turn from the texts at those paths.
    ``items`` is the path of a list whose entries have a role and a text field.
    ``role`` and ``text`` alone describe a record that is itself one turn.
    """

    fixed: tuple[tuple[str, tuple[str, ...]], ...] = ()
    items: str = ""
    role: str = ""
    text: str = ""
    names: dict[str, str] = field(default_factory=dict)  # other names of roles

    def paths(self) -> tuple[str, ...]:
        if self.fixed:
            return tuple(path for _, paths in self.fixed for path in paths)
        at = f"{self.items}[0]" if self.items else "$"
        return f"{at}.{self.role}", f"{at}.{self.text}"


LAYOUTS = (
    Layout(role="role", text="text"),
    Layout(role="role", text="content"),
    Layout(items="$.messages", role="role", text="content"),
    Layout(items="$.conversations", role="from", text="value", names={"human": "user", "gpt": "assistant"}),
    Layout(fixed=(("user", ("$.prompt",)), ("assistant", ("$.completion",)))),
    Layout(fixed=(("user", ("$.prompt",)), ("assistant", ("$.response",)))),
    Layout(fixed=(("user", ("$.instruction",)), ("assistant", ("$.output",)))),
    Layout(fixed=(("user", ("$.instruction", "$.input")), ("assistant", ("$.output",)))),
    Layout(fixed=(("system", ("$.system",)), ("user", ("$.prompt",)), ("assistant", ("$.response",)))),
)
_KNOWN_PATHS = sorted({path for layout in LAYOUTS for path in layout.paths()})


def fingerprint(record: Column) -> Column:
    """Hash of the nested field paths of a variant; fields no layout knows don't count."""
    present = [F.when(F.schema_of_variant(F.variant_get(record, path, "variant")).isNotNull(), F.lit(path))
               for path in _KNOWN_PATHS]
    return F.xxhash64(F.array_compact(F.array(*present)))


def _layout_fingerprint(layout: Layout) -> Column:
    return F.xxhash64(F.array(*map(F.lit, sorted(layout.paths()))))


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _mapped(record: Column, layout: Layout) -> Column:
    """The turns of a record that has this layout."""
    at = lambda value, path: F.variant_get(value, path, "string")

    def named(role: Column) -> Column:
        for other, name in layout.names.items():
            role = F.when(role == other, name).otherwise(role)
        return role

    if layout.fixed:
        return F.array(*[_turn(F.lit(role), F.concat_ws("\n\n", *[F.nullif(at(record, p), F.lit("")) for p in paths]))
                         for role, paths in layout.fixed])
    if not layout.items:
        return F.array(_turn(named(at(record, f"$.{layout.role}")), at(record, f"$.{layout.text}")))
    return F.transform(
        F.variant_get(record, layout.items, "array<variant>"),
        lambda item: _turn(named(at(item, f"$.{layout.role}")), at(item, f"$.{layout.text}")))


def canonical_turns(record: Column) -> Column:
    """``array<struct<role, text>>`` of a variant; null if no layout has its fingerprint."""
    found, turns = fingerprint(record), F.lit(None).cast("array<struct<role:string,text:string>>")
    for layout in LAYOUTS:
        turns = F.when(found == _layout_fingerprint(layout), _mapped(record, layout)).otherwise(turns)
    return turns


def _escape(text: Column, escapes=ESCAPES) -> Column:
    for control, safe in escapes:
        text = F.replace(text, F.lit(control), F.lit(safe))
    return text


def _unescape(text: Column, escapes=ESCAPES) -> Column:
    for control, safe in reversed(escapes):
        text = F.replace(text, F.lit(safe), F.lit(control))
    return text


def format_conversations(records: DataFrame) -> DataFrame:
    """One training text per conversation.

    ``records`` has conversation_id, position and record (a variant: a whole
    conversation, or one of its turns).  Returns conversation_id, formatted,
    and segments: the same text cut into ``struct<text, loss>``, where loss
    marks what a model is trained on, the assistant's texts.  A null text or
    role is empty; repeated rows are turns of their own; equal positions are
    ordered by role and text, null positions come first.  Records of unknown
    layout have no turns; ``unknown_layouts`` reports them.
    """
    turns = records.select("conversation_id", "position", F.posexplode(canonical_turns(F.col("record"))).alias("n", "turn"))
    gathered = turns.groupBy("conversation_id").agg(
        F.sort_array(F.collect_list(F.struct("position", "n", "turn"))).alias("turns"))
    part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        part(F.concat(F.lit(TURN_START), _escape(t.turn.role, ROLE_ESCAPES), F.lit(ROLE_END)), F.lit(False)),
        part(_escape(t.turn.text), t.turn.role == TRAINED_ROLE),
        part(F.lit(TURN_END), F.lit(False)))))
    return gathered.select("conversation_id", segments.alias("segments")).select(
        "conversation_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def unknown_layouts(records: DataFrame) -> DataFrame:
    """How many records no layout fits, by fingerprint, with one schema as an example."""
    return (
        records.filter(canonical_turns(F.col("record")).isNull())
        .groupBy(fingerprint(F.col("record")).alias("fingerprint"))
        .agg(F.count("*").alias("n_records"), F.min(F.schema_of_variant("record")).alias("example")))


def read_turns(formatted: Column) -> Column:
    """``array<struct<role, text>>`` read back from a training text."""
    pieces = F.split(formatted, TURN_END)

    def turn(piece):
        role = F.substring_index(piece, ROLE_END, 1)
        return F.struct(
            _unescape(F.substring(role, len(TURN_START) + 1, 2**31 - 1), ROLE_ESCAPES).alias("role"),
            _unescape(F.substring(piece, F.length(role) + len(ROLE_END) + 1, F.length(piece))).alias("text"))

    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def trained_texts(segments: Column) -> Column:
    """The texts under the loss mask, in order, unescaped."""
    return F.transform(F.filter(segments, lambda s: s.loss), lambda s: _unescape(s.text))


def turn_records(conversations: DataFrame) -> DataFrame:
    """Records for ``format_conversations`` from a table with one row per turn."""
    return conversations.select(
        F.col("conv_id").alias("conversation_id"), F.col("turn").alias("position"),
        F.to_variant_object(F.struct("role", "text")).alias("record"))


def formatted_digest(conversations: DataFrame) -> DataFrame:
    """Sizes and digests of every formatted conversation, read back from its text and loss mask."""
    read = format_conversations(turn_records(conversations)).select(
        F.col("conversation_id").alias("conv_id"), "formatted", read_turns(F.col("formatted")).alias("turns"),
        F.array_join(trained_texts(F.col("segments")), "").alias("trained"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
