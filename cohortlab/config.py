"""Study parameters, kept out of the operators so they can be changed per run."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class StudyConfig:
    """Patterns, dates, zones and horizons of one study run.

    Patterns use SQL LIKE syntax: ``%`` matches any run of characters and
    ``_`` exactly one character.  ``tag_pattern`` and ``exclude_pattern`` are
    matched with ASCII letter case ignored; the two case-type patterns are
    case-sensitive.
    """

    # Comment tag that puts a case in the test arm.
    tag_pattern: str = "%#scorecard%"
    # Origin (queue or rule) whose cases are kept out of the test arm.
    exclude_pattern: str = "%late_rule%"
    # Case type opened by the automatic test rule.
    rule_pattern: str = "%rule_test%"
    # Case type of the control arm.
    control_pattern: str = "%rule_control%"
    # Local calendar days on which control cases are not trusted.
    blackout_dates: tuple[str, ...] = ("2023-02-09", "2023-02-10")
    # Zone of the stored wall-clock times, and the zone control dates are reported in.
    source_tz: str = "America/Los_Angeles"
    target_tz: str = "UTC"
    # Window lengths in days; pre covers offsets -N..0 and post 1..N+1.
    horizons: tuple[int, ...] = (30, 60, 90, 180)
    # Days-to-respond thresholds of the request study.
    response_thresholds: tuple[int, ...] = (7, 30)
    # Anchor sets at or under this many rows are broadcast into the fact join.
    broadcast_anchor_rows: int = 2_000_000


DEFAULT_CONFIG = StudyConfig()
