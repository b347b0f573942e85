"""Chat formatting: a finite-state machine over roles and a declarative template.

The template names the control strings, the roles that carry the training
loss and the turns that may follow each other.  Everything is a column
expression; a conversation becomes one row of text segments with loss flags.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks of a turn, roles under the loss mask, and the states of the role machine.

    ``moves`` maps a state and the next role to the next state; a pair that is
    absent is an error.  ``final`` holds the states a conversation may end in.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    loss_roles: tuple[str, ...] = ("assistant",)
    first: str = "begin"
    final: tuple[str, ...] = ("answered",)
    moves: dict[tuple[str, str], str] = field(default_factory=lambda: {
        ("begin", "system"): "told",
        ("begin", "user"): "asked",
        ("told", "user"): "asked",
        ("asked", "assistant"): "answered",
        ("answered", "user"): "asked",
    })


CHATML = ChatTemplate()


def escape(text: Column) -> Column:
    r"""Put one more backslash between ``<`` and ``|``, so that no control string remains."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape` exactly."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _machine(turns: Column, template: ChatTemplate) -> Column:
    """The state after all turns, or null after a move that the template lacks."""
    moves = F.create_map(*[F.lit(x) for (state, role), to in template.moves.items() for x in (f"{state}\n{role}", to)])
    return F.aggregate(turns, F.lit(template.first),
                       lambda state, turn: F.try_element_at(moves, F.concat(state, F.lit("\n"), turn["role"])))


def format_chats(conversations: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments``, ``formatted``, ``in_order``.

    ``segments`` is an array of (text, loss) whose texts, joined, are
    ``formatted``; ``loss`` marks the escaped texts of the template's loss
    roles and nothing else.  ``in_order`` tells whether the roles follow the
    template's machine to a final state; conversations that do not are still
    formatted whole, for the caller to judge.

    Rows are taken by ``turn`` (null first), equal turns by role and text;
    repeated rows stay.  A null text or role is empty, role names have no line
    breaks, and rows with a null
    ``conv_id`` form one conversation.  Other columns are ignored.
    """
    turn = F.struct(
        "turn",
        F.coalesce(F.col("role"), F.lit("")).alias("role"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
    )
    chats = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def pieces(turn: Column) -> Column:
        def segment(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        off = F.lit(False)
        return F.array(
            segment(F.concat(F.lit(template.start), escape(turn["role"]), F.lit("\n")), off),
            segment(escape(turn["text"]), turn["role"].isin(*template.loss_roles)),
            segment(F.lit(template.end + "\n"), off),
        )

    end = _machine(F.col("turns"), template)
    return chats.select(
        "conv_id",
        F.flatten(F.transform("turns", pieces)).alias("segments"),
        F.coalesce(end.isin(*template.final), F.lit(False)).alias("in_order"),
    ).withColumn("formatted", F.concat_ws("", F.col("segments.text")))


def read_chats(formatted: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Read the turns back from ``formatted``: adds ``turns``, an array of (role, text)."""
    parts = F.split("formatted", F.concat(F.lit(r"\Q"), F.lit(template.start), F.lit(r"\E")))
    tail = len(template.end) + 1

    def turn(part: Column) -> Column:
        cut = F.instr(part, F.lit("\n"))
        return F.struct(
            unescape(F.substring(part, F.lit(1), cut - 1)).alias("role"),
            unescape(F.substring(part, cut + 1, F.char_length(part) - cut - tail)).alias("text"),
        )

    return formatted.withColumn("turns", F.transform(F.slice(parts, F.lit(2), F.size(parts)), turn))
