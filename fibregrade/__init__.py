"""Service-quality scorecards for internet providers, built on Apache Spark."""

from fibregrade.rules import Cycle, Rules

__all__ = ["Cycle", "Rules"]
