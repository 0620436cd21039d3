"""Timing rules for windowing and matching. The defaults are the production values."""

from dataclasses import dataclass


@dataclass(frozen=True)
class WindowRule:
    """Messages are counted in epoch-aligned tumbling windows, which close ``grace_ms`` after their end."""

    window_ms: int = 10_000
    grace_ms: int = 10

    def __post_init__(self) -> None:
        if self.window_ms <= 0 or self.grace_ms < 0:
            raise ValueError(
                f"the window must be positive and the grace not negative: {self}"
            )


@dataclass(frozen=True)
class MatchRule:
    """Supply and demand counts for the same city match when they are at most ``tolerance_ms`` apart."""

    tolerance_ms: int = 5_000
    grace_ms: int = 1_000

    def __post_init__(self) -> None:
        if self.tolerance_ms < 0 or self.grace_ms < 0:
            raise ValueError(
                f"the tolerance and the grace must not be negative: {self}"
            )

    @property
    def lateness_ms(self) -> int:
        """The allowed lateness of a count relative to its feed: the full join window plus the grace period."""
        return 2 * self.tolerance_ms + self.grace_ms
