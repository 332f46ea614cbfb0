"""Data quality check results, and enforcement that fails the job when a check fails."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame


class CheckFailed(ValueError):
    """Raised when a constraint or reconciliation fails. The message includes the measured values."""


@dataclass(frozen=True)
class Check:
    name: str
    passed: bool
    measures: Mapping[str, object]

    @classmethod
    def of_equal(cls, name: str, measures: Mapping[str, object]) -> "Check":
        """Create a check that passes if all the measures are equal."""
        return cls(name, len(set(measures.values())) == 1, measures)

    @classmethod
    def from_report(cls, name: str, report: DataFrame) -> "Check":
        """Evaluate a one-row report that has a ``passed`` column."""
        measures = report.first().asDict()
        return cls(name, measures.pop("passed"), measures)

    @classmethod
    def from_violations(cls, name: str, violation_counts: DataFrame) -> "Check":
        """Evaluate a report with one ``(name, count)`` row per violation type."""
        measures = {
            kind: count for kind, count in sorted(violation_counts.collect()) if count
        }
        return cls(name, not measures, measures)

    @property
    def detail(self) -> str:
        return ", ".join(f"{name}={value}" for name, value in self.measures.items())


def enforce(checks: Iterable[Check]) -> None:
    """Raise ``CheckFailed`` if any of the checks failed."""
    failures = [
        f"{check.name} failed: {check.detail}" for check in checks if not check.passed
    ]
    if failures:
        raise CheckFailed("; ".join(failures))
