"""Rebuild conversations from their event logs and render them for training.

A log holds what happened to each message: streamed deltas append text, an
edit or a regeneration starts the message anew. Events are folded per message
first, so a long conversation meets only as finished messages. The template
marks turns with control strings; the same strings inside a text are escaped,
and ``parse_turns`` reads the turns back exactly. Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DELTA, EDIT, REGENERATE = "delta", "edit", "regenerate"

#: Opens and closes a turn that is trained on, and any other turn.
TRAINED = ("<s>", "</s>")
CONTEXT = ("[INST]", "[/INST]")
_CONTROL = r"(\\|[<\[](?=/?(?:s>|INST\])))"


def escape(text: Column) -> Column:
    """No control string is left: a backslash follows its first character, and every backslash."""
    return F.regexp_replace(text, _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, message, role, text) of a log (conv_id, message, seq, kind, role, text).

    Events apply in order of ``seq``; equal numbers in order of kind, role and
    text. Null texts are empty, a message has its last role that is not null
    (else an empty one), and an unknown kind appends. Other columns are
    dropped; an empty log gives no messages.
    """
    event = F.struct("seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    log = events.groupBy("conv_id", "message").agg(F.sort_array(F.collect_list(event)).alias("log"))
    starts = F.transform("log", lambda e, i: F.when(e["kind"].isin(EDIT, REGENERATE), i + 1).otherwise(1))
    current = F.slice("log", F.array_max(starts), F.size("log"))
    roles = F.filter(F.transform("log", lambda e: e["role"]), lambda role: role.isNotNull())
    return log.select(
        "conv_id", "message",
        F.coalesce(F.get(roles, F.size(roles) - 1), F.lit("")).alias("role"),
        F.array_join(F.transform(current, lambda e: e["text"]), "").alias("text"),
    )


def render(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row for each conversation: conv_id, ``formatted``, and ``segments`` of it with their loss flag.

    The segments joined are ``formatted``; the loss covers the text of each
    message of ``trained_role`` and nothing else. Messages stand in order of
    ``message``, null first.
    """
    role_line = lambda m: F.concat(F.regexp_replace(escape(m["role"]), "\n", "\\\\\n"), F.lit("\n"))
    trained = lambda m: m["role"] == trained_role
    mark = lambda m, i: F.when(trained(m), F.lit(TRAINED[i])).otherwise(F.lit(CONTEXT[i]))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    chats = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("message", "role", "text"))).alias("_messages"))
    segments = F.flatten(F.transform("_messages", lambda m: F.array(
        segment(F.concat(mark(m, 0), role_line(m)), F.lit(False)),
        segment(escape(m["text"]), trained(m)),
        segment(mark(m, 1), F.lit(False)),
    )))
    return chats.select("conv_id", segments.alias("segments")).withColumn(
        "formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def parse_turns(formatted: Column) -> Column:
    """The turns (role, text) of a rendered conversation."""
    turns = F.filter(F.split(formatted, r"(?<=</s>|\[/INST\])"), lambda turn: turn != "")
    inner = lambda turn: F.regexp_replace(turn, r"^(?:<s>|\[INST\])|(?:</s>|\[/INST\])$", "")
    role = r"^((?:[^\\\n]|\\[\s\S])*+)\n"
    return F.transform(turns, lambda turn: F.struct(
        unescape(F.regexp_extract(inner(turn), role, 1)).alias("role"),
        unescape(F.regexp_replace(inner(turn), role, "")).alias("text"),
    ))


def loss_text(segments: Column) -> Column:
    """All text under the loss, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
