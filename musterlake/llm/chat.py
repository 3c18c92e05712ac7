"""Split conversations into training windows within a token budget, using only DataFrame functions.

Each turn is formatted as ``### role: text</turn>`` followed by a newline. Delimiters inside roles and message text
are escaped with a backslash, so a message cannot close its turn or inject another.

Window boundaries are computed from prefix sums of token counts. Every window after a conversation's first repeats
the system turn and recent history as context. The loss mask covers only the assistant turns that are new in a window,
so each is a training target exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterlake.functions.numbers import int_divide
from musterlake.functions.values import eval_once
from musterlake.operators.ordered import order_groups

TURN_START = "### "
ROLE_END = ": "
TURN_END = "</turn>\n"
MARKER_TOKENS = 3

SYSTEM_ROLE = "system"
TARGET_ROLE = "assistant"

# Fallback when no tokenizer counts are given: a run of letters, a run of digits or any other non-whitespace character.
_TOKEN_PATTERN = r"\p{L}+|\p{N}+|\S"

# Insert an escape character before a backslash, between two hashes, and inside the closing tag.
_TEXT_ESCAPE_PATTERN = r"(?=\\)|(?<=#)(?=#)|(?<=<)(?=/turn>)"
_ROLE_ESCAPE_PATTERN = _TEXT_ESCAPE_PATTERN + "|(?<=:)(?= )"


@dataclass(frozen=True)
class WindowBudget:
    """The maximum ``tokens`` per window, and the limits on repeated history within that budget.

    Conversations are split into sections of ``section_turns`` turns to distribute very long ones across tasks.
    Each section starts a new window.
    """

    tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 384
    section_turns: int = 512

    def __post_init__(self) -> None:
        if (
            self.tokens < 1
            or self.history_tokens < 0
            or not 0 <= self.history_turns < self.section_turns
        ):
            raise ValueError(
                "the budget must be positive, and the history shorter than a section"
            )


def build_chat_windows(
    turns_df: DataFrame,
    budget: WindowBudget = WindowBudget(),
    token_count: Column | None = None,
) -> DataFrame:
    """Format rows of ``conv_id, turn, role, text`` into windows of complete turns.

    Returns ``conv_id, first_turn, new_turns, repeated_turns, n_tokens, over_budget, text, loss_spans``. ``first_turn``
    is the zero-based position of the window's first new turn in the conversation. Each span has a zero-based ``start``
    and a ``length`` in code points. ``token_count`` optionally supplies per-row counts from a tokenizer.

    Text is never truncated: a turn that does not fit alongside the system turn gets a window marked ``over_budget``.
    A null role or text is treated as an empty string. Rows are ordered by turn (nulls last), role and text, and are not
    deduplicated. Rows with a null ``conv_id`` form one conversation. Other columns are ignored, and empty input
    produces no rows.
    """
    sections_df = _split_into_sections(
        _add_turn_positions(turns_df, token_count), budget
    )
    exploded_df = sections_df.select(
        "conv_id",
        "system",
        F.inline(
            eval_once(
                F.col("turns"), lambda turns: _build_section_windows(turns, budget)
            )
        ),
    )
    needs_system_turn = F.col("system").isNotNull() & (F.col("first_turn") > 0)
    window_turns = F.when(
        needs_system_turn, F.concat(F.array("system"), "turns")
    ).otherwise(F.col("turns"))
    windows_df = exploded_df.select(
        "conv_id", "first_turn", window_turns.alias("turns")
    )

    n_repeated = F.size(
        F.filter("turns", lambda turn: turn["position"] < F.col("first_turn"))
    )
    n_tokens = F.aggregate(
        "turns", F.lit(0).cast("long"), lambda acc, turn: acc + turn["tokens"]
    )
    return windows_df.select(
        "conv_id",
        "first_turn",
        (F.size("turns") - n_repeated).alias("new_turns"),
        n_repeated.alias("repeated_turns"),
        n_tokens.alias("n_tokens"),
        (n_tokens > budget.tokens).alias("over_budget"),
        F.array_join(F.transform("turns", _format_turn), "").alias("text"),
        _compute_loss_spans(F.col("turns"), F.col("first_turn")).alias("loss_spans"),
    )


def new_turns(text: Column, repeated_turns: Column) -> Column:
    """Parse a window's text into the original ``role, text`` pairs, skipping repeated context turns."""

    def parse_turn(formatted: Column) -> Column:
        parts = F.split(F.substr(formatted, F.lit(len(TURN_START) + 1)), ROLE_END, 2)
        return F.struct(
            _unescape(parts[0]).alias("role"), _unescape(parts[1]).alias("text")
        )

    new_turns = F.filter(
        F.split(text, TURN_END),
        lambda formatted, index: (index >= repeated_turns) & (formatted != ""),
    )
    return F.transform(new_turns, parse_turn)


def extract_target_texts(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each span in a window's loss mask."""
    return F.transform(
        loss_spans,
        lambda span: _unescape(F.substr(text, span["start"] + 1, span["length"])),
    )


def _escape(col_name: str, pattern: str) -> Column:
    return F.regexp_replace(col_name, pattern, r"\\").alias(col_name)


def _unescape(value: Column) -> Column:
    return F.regexp_replace(value, r"\\(.)", "$1")


def _format_turn(turn: Column) -> Column:
    return F.concat(
        F.lit(TURN_START), turn["role"], F.lit(ROLE_END), turn["text"], F.lit(TURN_END)
    )


def _add_turn_positions(turns_df: DataFrame, token_count: Column | None) -> DataFrame:
    """Add each turn's ``position``, preceding token total (``before``) and conversation's ``turn_count``."""
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    text_tokens = (
        F.regexp_count(text, F.lit(_TOKEN_PATTERN))
        if token_count is None
        else F.coalesce(token_count, F.lit(0))
    )
    normalized_df = turns_df.select(
        "conv_id",
        F.col("turn").isNull().alias("is_unnumbered"),
        F.coalesce("turn", F.lit(0)).alias("turn"),
        role.alias("role"),
        text.alias("text"),
        (text_tokens.cast("long") + MARKER_TOKENS).alias("tokens"),
    )
    ordered_groups = order_groups(
        normalized_df, ["conv_id"], ["is_unnumbered", "turn", "role", "text"]
    )
    cumulative_df = ordered_groups.with_sums(
        {"number": F.lit(1), "through": F.col("tokens")}, {"turn_count": F.lit(1)}
    ).rows
    return cumulative_df.withColumns(
        {"position": F.col("number") - 1, "before": F.col("through") - F.col("tokens")}
    )


def _split_into_sections(indexed_df: DataFrame, budget: WindowBudget) -> DataFrame:
    """Return one row per section with the ``system`` turn and the section's ``turns``, preceded by their history."""
    position = F.col("position")
    is_system = (position == 0) & (F.col("role") == SYSTEM_ROLE)
    last_dependent_position = F.least(
        F.when(~is_system, position + budget.history_turns), F.col("turn_count") - 1
    )
    section_ids = F.sequence(
        int_divide(position, budget.section_turns),
        int_divide(last_dependent_position, budget.section_turns),
    )
    turn = F.struct(
        "position",
        "before",
        "tokens",
        _escape("role", _ROLE_ESCAPE_PATTERN),
        _escape("text", _TEXT_ESCAPE_PATTERN),
    )
    exploded_df = indexed_df.select(
        "conv_id",
        is_system.alias("is_system"),
        turn.alias("turn"),
        F.explode(section_ids).alias("section"),
    )
    in_section_or_history = (
        F.col("turn.position") + budget.history_turns
        >= F.col("section") * budget.section_turns
    )
    return exploded_df.groupBy("conv_id", "section").agg(
        F.first(F.when(F.col("is_system"), F.col("turn")), ignorenulls=True).alias(
            "system"
        ),
        F.sort_array(
            F.collect_list(F.when(in_section_or_history, F.col("turn")))
        ).alias("turns"),
    )


def _build_section_windows(turns: Column, budget: WindowBudget) -> Column:
    """Split a section into windows, each with its ``first_turn`` and its ``turns`` including history."""
    base_position = turns[0]["position"]
    section_start = F.col("section") * budget.section_turns
    n_system_turns = F.col("system").isNotNull().cast("long")
    system_tokens = F.coalesce("system.tokens", F.lit(0))

    def slice_turns(start: Column, end: Column) -> Column:
        return F.slice(
            turns, (start - base_position + 1).cast("int"), (end - start).cast("int")
        )

    def build_boundary(turn: Column) -> Column:
        """Return the start positions and token prefix sum ``limit`` of a window whose first new turn is ``turn``."""
        position = turn["position"]
        available_tokens = budget.tokens - F.when(
            position > 0, system_tokens
        ).otherwise(0)
        history_budget = F.greatest(
            F.least(available_tokens - turn["tokens"], F.lit(budget.history_tokens)),
            F.lit(0),
        )
        min_position = F.least(
            F.greatest(position - budget.history_turns, n_system_turns), position
        )
        first_included = F.filter(
            slice_turns(min_position, position + 1),
            lambda candidate: turn["before"] - candidate["before"] <= history_budget,
        )[0]
        limit = first_included["before"] + available_tokens
        return F.struct(
            position.alias("new"),
            first_included["position"].alias("shown"),
            limit.alias("limit"),
        )

    def accumulate_boundaries(acc: Column, turn: Column) -> Column:
        exceeds_limit = turn["before"] + turn["tokens"] > F.element_at(acc, -1)["limit"]
        can_start_window = turn["position"] > F.greatest(section_start, n_system_turns)
        return F.when(
            can_start_window & exceeds_limit,
            F.concat(acc, F.array(build_boundary(turn))),
        ).otherwise(acc)

    def build_windows(boundaries: Column) -> Column:
        def build_window(boundary: Column, index: Column) -> Column:
            end = F.coalesce(
                F.get(boundaries, index + 1)["new"], base_position + F.size(turns)
            )
            return F.struct(
                boundary["new"].alias("first_turn"),
                slice_turns(boundary["shown"], end).alias("turns"),
            )

        return F.transform(boundaries, build_window)

    initial_boundaries = F.transform(
        slice_turns(section_start, section_start + 1), build_boundary
    )
    return eval_once(
        F.aggregate(
            turns,
            initial_boundaries.cast(
                "array<struct<new: long, shown: long, limit: long>>"
            ),
            accumulate_boundaries,
        ),
        build_windows,
    )


def _compute_loss_spans(turns: Column, first_turn: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = (
            acc["written"] + len(TURN_START) + F.length(turn["role"]) + len(ROLE_END)
        )
        span = F.struct(start.alias("start"), F.length(turn["text"]).alias("length"))
        is_target = (turn["role"] == TARGET_ROLE) & (turn["position"] >= first_turn)
        spans = F.when(is_target, F.concat(acc["spans"], F.array(span))).otherwise(
            acc["spans"]
        )
        return F.struct(
            (start + span["length"] + len(TURN_END)).alias("written"),
            spans.alias("spans"),
        )

    empty_spans = F.array().cast("array<struct<start: int, length: int>>")
    return F.aggregate(
        turns,
        F.struct(F.lit(0).alias("written"), empty_spans.alias("spans")),
        accumulate_spans,
    )["spans"]
