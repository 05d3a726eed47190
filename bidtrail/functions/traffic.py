"""Tracker program and traffic source rules shared by batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count_if, expr, when

from bidtrail.functions.expressions import aliased_columns
from bidtrail.settings import HouseAlias, TrafficSources


def resolve_program_id(aliases: Sequence[HouseAlias]) -> Column:
    """Return the first matching alias's house ID as a string, falling back to the row's `program_id`."""
    program_id = col("program_id")
    url = col("url")
    alias_cases = []
    for alias in aliases:
        is_match = program_id == alias.program
        if alias.url_prefix is not None:
            is_match &= url.startswith(alias.url_prefix)
        alias_cases.append(when(is_match, str(alias.house_id)))
    return coalesce(*alias_cases, program_id)


def source_label(source: str) -> Column:
    """Return the source's report label, replacing null with 'uncertain'."""
    return expr(f"coalesce({source}, 'uncertain')")


def is_focus(source: str, traffic: TrafficSources) -> Column:
    """Check whether the column equals the focus source. Null-safe: a null source yields false."""
    return col(source).eqNullSafe(traffic.focus)


def source_votes(traffic: TrafficSources) -> list[Column]:
    """Build the `focus_votes`, `other_votes` and `first_source` aggregates. Expects rows with a non-null source."""
    source = col("traffic_source")
    return aliased_columns(
        focus_votes=count_if(source == traffic.focus),
        other_votes=count_if(source == traffic.other),
        first_source="min(struct(event_ts, traffic_source)).traffic_source",
    )


def majority_source(traffic: TrafficSources) -> Column:
    """Return the majority source from the `source_votes` columns, or null on a tie."""
    return when(expr("focus_votes > other_votes"), traffic.focus).when(
        expr("focus_votes < other_votes"), traffic.other
    )


def inferred_source(traffic: TrafficSources) -> Column:
    """Return the majority source from the `source_votes` columns, or the earliest source on a tie."""
    return majority_source(traffic).otherwise(col("first_source"))
