"""Rebuilds conversations from their event logs and renders them for training, using only built-in functions.

Each event has a ``conv_id``, the ``turn`` and ``message_id`` of its message, a sequence number ``seq``, a
``kind``, and a ``role`` and ``text`` where applicable:

- ``message`` creates a message with the event's text, and ``edit`` and ``regenerate`` reset it to theirs;
- ``delta`` appends streamed text;
- ``delete`` removes the message, unless a later event recreates it.

Conversations are partitioned into parts with a fixed number of turns, so a very long one is spread over many
tasks. Message resolution and rendering share a single shuffle.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.operators.prefilter import flag_candidates

TURNS_PER_PART = 128

_RESET_EVENT_TYPES = ["message", "edit", "regenerate", "delete"]
_PART = ["conv_id", "part"]
_MESSAGE = [*_PART, "turn", "message_id"]


@dataclass(frozen=True)
class Template:
    """Chat template that renders a turn as ``turn_start``, role, ``role_end``, text, ``turn_end``.

    Within roles and texts, these markers and the ``reserved`` strings are escaped with a backslash after their
    first character, and backslashes are doubled. This prevents text from injecting a turn and is reversible.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        first_chars = {token[:1] for token in self.controls}
        if any(
            len(token) < 2 or "\\" in token or first_chars & set(token[1:])
            for token in self.controls
        ):
            raise ValueError(
                "a control string needs two characters, no backslash, and no opening character inside"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        token_start_pattern = "|".join(
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.controls
        )
        return F.regexp_replace(text, rf"\\|{token_start_pattern}", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def turns_as_events(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Convert completed turns (``conv_id``, ``turn``, ``role``, ``text``) to one ``message`` event per row.

    Rows in the same turn, including duplicates, remain separate messages ordered by role and text. The result is
    partitioned by part, so formatting it with the same ``turns_per_part`` needs no further shuffle.
    """
    partition_cols = [F.col("conv_id"), _part_of_turn(turns_per_part)]
    message_id = F.row_number().over(
        Window.partitionBy(*partition_cols, "turn").orderBy("role", "text")
    )
    event_cols = {"message_id": message_id, "seq": F.lit(0), "kind": F.lit("message")}
    return (
        turns.select("conv_id", "turn", "role", "text")
        .repartition(*partition_cols)
        .withColumns(event_cols)
    )


def resolve_messages(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return each message's final ``role`` and ``text``, with ``conv_id``, ``part``, ``turn`` and ``message_id``.

    Events are deduplicated, and those with an unknown or null kind are ignored. A null ``seq`` sorts first;
    ties on ``seq`` put deltas last, then sort by kind and text. The latest non-null role is used. Null texts
    and roles become empty strings, and a null id or turn is a valid key that sorts first. Other columns are
    ignored, and an empty log produces no rows.
    """
    part = _part_of_turn(turns_per_part).alias("part")
    valid_events = events.filter(F.col("kind").isin("delta", *_RESET_EVENT_TYPES))
    log = valid_events.select(
        "conv_id", part, "turn", "message_id", "seq", "kind", "role", "text"
    ).repartition(*_PART)
    event = F.struct(
        "seq", (F.col("kind") == "delta").alias("appends"), "kind", "text", "role"
    )
    message_window = Window.partitionBy(*_MESSAGE)
    annotated = log.select(
        *_MESSAGE,
        event.alias("event"),
        F.max(F.when(F.col("kind") != "delta", event))
        .over(message_window)
        .alias("restart"),
        F.max(F.when(F.col("role").isNotNull(), F.struct("seq", "role")))
        .over(message_window)["role"]
        .alias("role"),
    )
    active_events = annotated.filter(
        "restart IS NULL OR (restart.kind != 'delete' AND event >= restart)"
    )
    return active_events.groupBy(*_MESSAGE).agg(
        F.coalesce(F.max("role"), F.lit("")).alias("role"),
        F.array_join(F.sort_array(F.collect_set("event"))["text"], "").alias("text"),
    )


def render(messages: DataFrame, template: Template = Template()) -> DataFrame:
    """Render the ``text`` of each conversation part. Concatenating in ``part`` order gives the full conversation.

    ``loss_mask`` lists the ``start`` (zero-based) and ``length`` of each message from a trained role, in code
    points of the part's text. Template markers are excluded.
    """
    header = F.concat(
        F.lit(template.turn_start),
        template.escape(F.col("role")),
        F.lit(template.role_end),
    )
    escaped = messages.select(
        *_MESSAGE,
        "role",
        header.alias("head"),
        template.escape(F.col("text")).alias("body"),
    )
    running_window = (
        Window.partitionBy(*_PART)
        .orderBy("turn", "message_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    tail_length = F.length("body") + len(template.turn_end)
    turn = F.struct(
        (
            F.sum(F.length("head") + tail_length).over(running_window) - tail_length
        ).alias("start"),
        F.length("body").alias("length"),
        F.col("role").isin(*template.trained_roles).alias("trained"),
        F.concat("head", "body", F.lit(template.turn_end)).alias("text"),
    )
    turns = F.sort_array(F.collect_list("turn")).alias("turns")
    parts = escaped.select(*_PART, turn.alias("turn")).groupBy(*_PART).agg(turns)
    trained_turns = F.filter("turns", lambda turn: turn["trained"])
    loss_mask = F.transform(
        trained_turns, lambda turn: turn.dropFields("trained", "text")
    )
    return parts.select(
        *_PART,
        F.array_join("turns.text", "").alias("text"),
        loss_mask.alias("loss_mask"),
    )


def format_conversations(
    events: DataFrame,
    template: Template = Template(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Resolve and render an event log. See ``resolve_messages`` for edge cases and ``render`` for the output."""
    return render(resolve_messages(events, turns_per_part), template)


def parse_turns(text: Column, template: Template = Template()) -> Column:
    """Parse rendered text into an array of turns, each with ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        role = F.substr(
            F.substring_index(turn, template.role_end, 1),
            F.lit(len(template.turn_start) + 1),
        )
        body = F.substring_index(turn, template.role_end, -1)
        return F.struct(
            template.unescape(role).alias("role"), template.unescape(body).alias("text")
        )

    return F.transform(
        F.array_remove(F.split(text, re.escape(template.turn_end)), ""), parse_turn
    )


def find_multipart_conversations(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """The ``conv_id`` of every conversation that may have several parts. Only ids and turn numbers are read."""
    part = _part_of_turn(turns_per_part)
    is_multipart = F.bool_or(part.isNull()) | (F.min(part) < F.max(part))
    return (
        events.groupBy("conv_id")
        .agg(is_multipart.alias("split"))
        .filter("split")
        .select("conv_id")
    )


def audit(
    rendered: DataFrame, template: Template = Template(), split: DataFrame | None = None
) -> DataFrame:
    """Parse rendered parts, and return the size and digest of each conversation's turns and trained text.

    Single-part conversations are hashed before the shuffle. SHA-256 digests cannot be combined, so, unlike in
    rendering, each multipart conversation is shuffled to a single task. Finding them takes a second scan of
    ``rendered`` unless the result of ``find_multipart_conversations`` is passed as ``split``; the job fails if
    ``split`` omits one.
    """
    if split is None:
        split = rendered.groupBy("conv_id").count().filter("count > 1")
    conv_hash = F.xxhash64("conv_id")
    parts = flag_candidates(
        _parse_rendered(rendered, template),
        conv_hash,
        split.select(conv_hash.alias("digest")),
        "split",
    )
    lines = F.array_join("lines", "").alias("lines")
    part_stats = parts.select(
        "conv_id",
        "formatted_chars",
        F.size("lines").alias("n_turns"),
        F.length("trained").alias("loss_chars"),
        F.when(F.col("split"), F.struct("part", lines, "trained")).alias("texts"),
        F.when(~F.col("split"), _digests(lines, F.col("trained"))).alias("digests"),
    )
    conv_stats = part_stats.groupBy("conv_id").agg(
        *[
            F.sum(name).alias(name)
            for name in ("n_turns", "loss_chars", "formatted_chars")
        ],
        F.sort_array(F.collect_list("texts")).alias("texts"),
        F.collect_list("digests").alias("digests"),
    )
    digests = (
        F.when(
            F.size("digests") == 0,
            _digests(
                F.array_join("texts.lines", ""), F.array_join("texts.trained", "")
            ),
        )
        .when(F.size("digests") == 1, F.col("digests")[0])
        .otherwise(
            F.raise_error("a conversation of several parts is not among the split ones")
        )
    )
    return conv_stats.withColumn("digests", digests).select(
        "conv_id",
        "n_turns",
        "digests.turns_sha256",
        "loss_chars",
        "digests.loss_sha256",
        "formatted_chars",
    )


def _parse_rendered(rendered: DataFrame, template: Template) -> DataFrame:
    """Parse each part into ``lines`` of role and text and the ``trained`` text in its loss mask, both unescaped."""

    def format_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    def extract_span(span: Column) -> Column:
        return template.unescape(
            F.substr("text", (span["start"] + 1).cast("int"), span["length"])
        )

    return rendered.select(
        *_PART,
        F.transform(parse_turns(F.col("text"), template), format_turn).alias("lines"),
        F.array_join(F.transform("loss_mask", extract_span), "").alias("trained"),
        F.length("text").alias("formatted_chars"),
    )


def _digests(turns_text: Column, trained_text: Column) -> Column:
    return F.struct(
        F.sha2(turns_text, 256).alias("turns_sha256"),
        F.sha2(trained_text, 256).alias("loss_sha256"),
    )


def _part_of_turn(turns_per_part: int) -> Column:
    return F.floor(F.col("turn") / turns_per_part)
