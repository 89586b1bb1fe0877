"""Chat formatting: conversations become training text with a loss flag per text segment.

A template declares the marks around a turn, the roles that may follow each other and the
roles whose text is trained on.  The turn order runs through the template's state machine;
everything is written with SQL functions, so no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks of a turn, the order of roles, and the roles whose text counts for the loss.

    `moves` maps a state to the roles allowed there and the state each leads to; a
    conversation starts in "start" and is complete when it ends in one of `final`.
    Marks have to start with "<|", which never occurs inside escaped text.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    trained_roles: tuple[str, ...] = ("assistant",)
    final: tuple[str, ...] = ("answered",)
    moves: dict[str, dict[str, str]] = field(default_factory=lambda: {
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    })


CHATML = ChatTemplate()


def escape_marks(text: Column) -> Column:
    """Put one more backslash into every "<|", "<\\|", "<\\\\|"..., so that no "<|" is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape_marks(text: Column) -> Column:
    """The exact inverse of `escape_marks`."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    # A role ends at the line break, so a line break inside it is written as "<\n|" is: escaped.
    return F.replace(F.replace(escape_marks(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _unescape_role(role: Column) -> Column:
    return unescape_marks(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def _follow_order(roles: Column, template: ChatTemplate) -> Column:
    """Run the state machine: the state reached, and the position of the first turn out of order."""
    moves = [F.lit(x) for state, roles_there in template.moves.items()
             for role, after in roles_there.items() for x in (f"{state}\n{role}", after)]
    table = F.create_map(*moves)
    begin = F.struct(F.lit("start").alias("state"), F.lit(0).alias("seen"), F.lit(None).cast("int").alias("bad"))

    def step(at: Column, role: Column) -> Column:
        after = F.try_element_at(table, F.concat(at["state"], F.lit("\n"), role))
        return F.struct(F.coalesce(after, at["state"]).alias("state"), (at["seen"] + 1).alias("seen"),
                        F.coalesce(at["bad"], F.when(after.isNull(), at["seen"] + 1)).alias("bad"))

    return F.aggregate(roles, begin, step)


def format_chats(conversations: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Format conversations (conv_id, turn, role, text), one row each.

    Returns conv_id; `segments`, the output in order as (text, loss) pairs, whose texts joined
    are the training text; `first_bad_turn`, the position from 1 of the first turn out of
    order (null if none); and `complete`, true when no turn is out of order and the last one
    ends the conversation properly.  Conversations out of order are formatted like all others.

    Turns are ordered by turn, then role and text, so repeated rows stay and have a fixed
    place.  A null text or role is empty, rows with a null turn come first, and rows with a
    null conv_id form one conversation.  Further columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def segments(t: Column) -> Column:
        return F.array(
            segment(F.concat(F.lit(template.turn_start), _escape_role(t["role"]), F.lit("\n")), F.lit(False)),
            segment(escape_marks(t["text"]), t["role"].isin(*template.trained_roles)),
            segment(F.lit(template.turn_end + "\n"), F.lit(False)),
        )

    return (
        chats.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"),
                     _follow_order(F.transform("turns", lambda t: t["role"]), template).alias("order"))
        .select("conv_id", "segments", F.col("order.bad").alias("first_bad_turn"),
                (F.col("order.bad").isNull() & F.col("order.state").isin(*template.final)).alias("complete"))
    )


def formatted_text(segments: Column) -> Column:
    """The whole training text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape_marks(s["text"])), "")


def read_turns(text: Column, template: ChatTemplate = CHATML) -> Column:
    """Read a training text back into its turns, an array of (role, text)."""
    parts = F.split(text, r"\Q" + template.turn_start + r"\E")

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        body = F.substring(part, F.length(role) + 2,
                           F.length(part) - F.length(role) - F.lit(len(template.turn_end) + 2))
        return F.struct(_unescape_role(role).alias("role"), unescape_marks(body).alias("text"))

    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def chat_digests(chats: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Fingerprints of formatted conversations, read back from the formatted text."""
    read = chats.select("conv_id", "first_bad_turn", "complete", formatted_text(F.col("segments")).alias("formatted"),
                        trained_text(F.col("segments")).alias("trained"))
    turns = read.select("*", read_turns(F.col("formatted"), template).alias("turns"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "first_bad_turn", "complete",
    )
