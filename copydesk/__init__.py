"""Compute, publish and analyze article completeness metrics for a news portal with Apache Spark."""

from copydesk.periods import Grain, Span
from copydesk.session import build_session
from copydesk.sources.store import Store
from copydesk.sources.tables import Sources

__all__ = ["Grain", "Sources", "Span", "Store", "build_session"]
