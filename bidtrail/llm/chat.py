"""Conversations as training text: a reversible template, windows within a token budget, and loss masks.

A turn is written `<|turn|>role<|text|>text<|end|>`. Everything here is built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    first,
    greatest,
    inline,
    lag,
    length,
    lit,
    min_by,
    regexp_count,
    regexp_replace,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from bidtrail.functions.expressions import aliased_columns
from bidtrail.llm.frames import let, string_or_empty
from bidtrail.operators.relational import semi_join, lookup, anti_join
from bidtrail.operators.running import MAX_ROWS_PER_WINDOW, with_preceding_sums
from bidtrail.session import configure_session

TURN = "<|turn|>"
TEXT = "<|text|>"
END = "<|end|>"
# The three marks and the role.
_TOKENS_PER_TURN = 4
# What follows the first character in the control strings of this and other common templates: <|name|>, <s>, </s>,
# <<SYS>>, <</SYS>>, [INST] and [/INST], with any backslashes that escape them already.
_CONTROL_TOKEN_LOOKAHEAD = r"(?=\\*+(?:\|\w++\|>|/?s>|/?SYS>>|/?INST\]))"
# One token as estimated without a vocabulary: up to four letters or digits, or any other visible character.
_TOKEN_PATTERN = r"[\p{L}\p{N}]{1,4}|\S"


def escape(text: Column) -> Column:
    r"""Break up control strings with a backslash: `</s>` becomes `<\/s>`, and that `<\\/s>`. Other text stays."""
    return regexp_replace(text, rf"([<\[]){_CONTROL_TOKEN_LOOKAHEAD}", r"$1\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, rf"([<\[])\\{_CONTROL_TOKEN_LOOKAHEAD}", "$1")


def format_conversations(
    turns: DataFrame,
    budget: int = 2048,
    history_turns: int = 2,
    token_count: Column | None = None,
    max_turns_in_a_task: int = MAX_ROWS_PER_WINDOW,
) -> DataFrame:
    """Cut conversations of (`conv_id`, `turn`, `role`, `text`) rows into windows of at most `budget` tokens.

    Every turn is new in exactly one window and is never cut. A later window starts with the conversation's opening
    system turn, if any, and as many of the last `history_turns` turns as fit. The loss mask covers the assistant's
    texts where they are new, so each is learnt once. A row per window:

    - `conv_id`, and `first_turn`: how many turns are new in earlier windows
    - `text`, and `n_repeated`: how many of its first turns are repeats
    - `loss_spans`: the `start` (from 0) and `length` of each masked-in text, in code points
    - `n_tokens`, and `over_budget`: true where one turn and the system turn are too long for any window, or the
      system turn takes over three quarters of the budget

    `token_count` gives the tokens of a row's text; by default they are estimated from its characters. Null roles and
    texts are empty. Turns go by `turn`, nulls first, then by role and text; a repeated row is another turn. Rows with a
    null `conv_id` form one conversation. One of more than `max_turns_in_a_task` turns is spread over many tasks, with
    the same result.
    """
    if budget < 1 or history_turns < 0:
        raise ValueError("budget must be positive, and history_turns not negative")
    configure_session(turns.sparkSession)
    estimate = regexp_count(escape(string_or_empty("text")), lit(_TOKEN_PATTERN))
    tokens = (
        estimate
        if token_count is None
        else greatest(coalesce(token_count, estimate), lit(0))
    )
    turns = turns.select(
        "conv_id",
        "turn",
        string_or_empty("role").alias("role"),
        string_or_empty("text").alias("text"),
        (tokens + _TOKENS_PER_TURN).cast("long").alias("tokens"),
    )
    huge = (
        turns.groupBy("conv_id")
        .count()
        .filter(col("count") > max_turns_in_a_task)
        .checkpoint()
    )
    if huge.isEmpty():
        return _render_windows(
            _build_candidates_single_task(turns, budget, history_turns), budget
        )
    ordinary = _build_candidates_single_task(
        anti_join(turns, huge, ["conv_id"]), budget, history_turns
    )
    spread = _build_candidates_distributed(
        semi_join(turns, huge, ["conv_id"]), budget, history_turns
    )
    return _render_windows(ordinary, budget).unionByName(
        _render_windows(spread, budget)
    )


def _build_candidates_single_task(
    turns: DataFrame, budget: int, history_turns: int
) -> DataFrame:
    """Each span with its own turns, those just before it and the system turn. The texts are shuffled once."""
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {
        "number": count("*").over(so_far) - 1,
        "start": F.sum("tokens").over(so_far) - col("tokens"),
    }
    turn = struct("number", "start", "tokens", "role", "text")
    recent = (lag(turn, back).over(in_order) for back in range(1, history_turns + 1))
    turns = (
        turns.withColumns(sums)
        .withColumn("system", first(when(col("role") == "system", turn)).over(so_far))
        .withColumn("system_tokens", expr("coalesce(system.tokens, 0)"))
        .withColumn("before", array(when(col("number") > 0, col("system")), *recent))
    )
    gathered = concat(
        array_distinct(array_compact(min_by("before", "number"))), collect_list(turn)
    )
    spans = _compute_turn_spans(turns, budget, gathered.alias("turns"))
    return spans.select(
        "conv_id", "system_tokens", "first_turn", "stop", inline("turns")
    )


def _build_candidates_distributed(
    turns: DataFrame, budget: int, history_turns: int
) -> DataFrame:
    """The same rows from prefix sums over slices of the conversations, with the turns fetched by their numbers."""
    turns = turns.withColumn("one", lit(1))
    turns = with_preceding_sums(
        turns, ["conv_id"], ["turn", "role"], ["text"], number="one", start="tokens"
    )
    turns = turns.drop("turn", "one").checkpoint()
    systems = turns.filter("number = 0 AND role = 'system'").selectExpr(
        "conv_id", "tokens AS system_tokens"
    )
    spans = _compute_turn_spans(
        lookup(turns, systems, ["conv_id"]).fillna({"system_tokens": 0}), budget
    )
    recent = f"sequence(greatest(first_turn - {history_turns:d}, 0), last_turn)"
    numbers = f"array_union(if(system_tokens > 0, array(0L), array()), {recent})"
    return lookup(
        spans.selectExpr("*", f"explode({numbers}) AS number"),
        turns,
        ["conv_id", "number"],
        "inner",
    )


def _compute_turn_spans(turns: DataFrame, budget: int, *measures: Column) -> DataFrame:
    """The runs of turns that are new in one window, chosen from each turn's prefix sum alone.

    After the system turn, the tokens are covered by frames as wide as the room that it leaves, each overlapping the
    one before by a quarter. A turn belongs to the first frame that holds its end, so the overlap stays free for
    history. A turn that starts before its frame gets a span of its own.
    """
    extent = aliased_columns(
        first_turn="min(number)", last_turn="max(number)", stop="max(start + tokens)"
    )
    return (
        turns.withColumn(
            "room", greatest(budget - col("system_tokens"), lit(max(budget // 4, 1)))
        )
        .withColumn("stride", expr("room - room DIV 4"))
        .withColumn(
            "frame",
            expr(
                "greatest(start + tokens - system_tokens - room + stride - 1, 0) DIV stride"
            ),
        )
        .withColumn(
            "alone", expr("greatest(start - system_tokens, 0) < frame * stride")
        )
        .groupBy("conv_id", "system_tokens", "frame", "alone")
        .agg(*extent, *measures)
    )


def _render_windows(candidates: DataFrame, budget: int) -> DataFrame:
    """A window per span: the system turn, the history that fits, and the span's own turns."""
    fits = f"system_tokens + stop - start <= {budget:d}"
    members = candidates.filter(
        f"number >= first_turn OR start < system_tokens OR {fits}"
    )
    body = escape(col("text"))
    so_far = Window.partitionBy("conv_id", "first_turn").orderBy("number")
    written = concat(lit(TURN), escape(col("role")), lit(TEXT), body, lit(END))
    members = members.withColumns({"length": length(body), "written": written})
    members = members.withColumn(
        "start", F.sum(length("written")).over(so_far) - len(END) - col("length")
    )
    is_target = "role = 'assistant' AND number >= first_turn"
    return members.groupBy("conv_id", "first_turn").agg(
        *aliased_columns(
            text="concat_ws('', sort_array(collect_list(struct(number, written))).written)",
            n_repeated="count_if(number < first_turn)",
            loss_spans=f"sort_array(collect_list(struct(start, length)) FILTER (WHERE {is_target}))",
            n_tokens="sum(tokens)",
            over_budget=f"sum(tokens) > {budget:d}",
        )
    )


def parse_turns(text: Column) -> Column:
    """The turns of a formatted text as an array of (`role`, `text`), unescaped."""

    def turn(written: Column) -> Column:
        role = substring_index(substring_index(written, TEXT, 1), TURN, -1)
        return struct(
            unescape(role).alias("role"),
            unescape(substring_index(written, TEXT, -1)).alias("text"),
        )

    return transform(array_remove(split(text, rf"\Q{END}\E"), ""), turn)


def parse_new_turns(text: Column, n_repeated: Column) -> Column:
    """Like `read_turns`, without those that an earlier window has."""
    return let(
        parse_turns(text),
        lambda turns: F.slice(turns, n_repeated.cast("int") + 1, size(turns)),
    )


def extract_loss_targets(text: Column, loss_spans: Column) -> Column:
    """The texts under a window's loss mask, unescaped."""
    return transform(
        loss_spans,
        lambda span: unescape(substring(text, span.start.cast("int") + 1, span.length)),
    )
