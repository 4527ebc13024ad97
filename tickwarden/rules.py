"""Window rules: window size, grace period and alarm threshold."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

MAX_MINUTES = 1440


@dataclass(frozen=True, order=True)
class WindowRule:
    """Monitor settings for one window size.

    Attributes:
        windowtime: The window size in minutes. It also identifies the rule.
        grace: Minutes for which a window accepts late quotes after it ends.
        tolerance: The relative change in the average that raises an alarm; 0.01 is 1%.
    """

    windowtime: int
    grace: int
    tolerance: float

    def __post_init__(self) -> None:
        _check_minutes("windowtime", self.windowtime, least=1)
        _check_minutes("grace", self.grace, least=0)
        is_numeric = isinstance(self.tolerance, (int, float)) and not isinstance(
            self.tolerance, bool
        )
        if not is_numeric or not math.isfinite(self.tolerance):
            raise ValueError(
                f"the {self.windowtime}-minute window needs a finite number as tolerance, got {self.tolerance!r}"
            )

    def __str__(self) -> str:
        return f"{self.windowtime}:{float(self.tolerance)}:{self.grace}"

    @classmethod
    def parse(cls, text: str) -> WindowRule:
        """Parse ``MINUTES:TOLERANCE[:GRACE]``, such as "5:0.002". The grace period defaults to the window size."""
        parts = text.split(":")
        if len(parts) not in (2, 3):
            raise ValueError(
                f"a rule is written MINUTES:TOLERANCE[:GRACE], got {text!r}"
            )
        windowtime, tolerance, grace = [*parts, parts[0]][:3]
        return cls(int(windowtime), int(grace), float(tolerance))


Rules = tuple[WindowRule, ...]


def _check_minutes(name: str, value: object, least: int) -> None:
    if type(value) is not int or not least <= value <= MAX_MINUTES:
        raise ValueError(
            f"{name} must be whole minutes from {least} to {MAX_MINUTES}, got {value!r}"
        )


def build_rule_set(rules: Iterable[WindowRule]) -> Rules:
    """Sort rules by window size, raising ``ValueError`` on duplicate sizes."""
    sorted_rules = tuple(sorted(rules))
    if len({rule.windowtime for rule in sorted_rules}) != len(sorted_rules):
        raise ValueError("each window size may have only one rule")
    return sorted_rules


def rules_from_table(rules_df: DataFrame) -> Rules:
    """Collect and validate a rules table, so that plans can inline the rules as literals instead of joining them.

    There are only ``MAX_MINUTES`` window sizes. A longer table must fail validation within its first
    ``MAX_MINUTES + 1`` rows, so at most that many are collected.
    """
    rows = rules_df.select("windowtime", "grace", "tolerance").take(MAX_MINUTES + 1)
    return build_rule_set(WindowRule(*row) for row in rows)


# Defaults: three window sizes, a grace period equal to the window size, and an alarm for every update.
DEFAULT_RULES: Rules = (
    WindowRule(5, 5, 0.0),
    WindowRule(10, 10, 0.0),
    WindowRule(15, 15, 0.0),
)
