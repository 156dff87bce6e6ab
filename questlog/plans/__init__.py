"""Whole jobs: the telemetry model over one event log, the warehouse build and incremental loads."""

from questlog.plans.telemetry import Telemetry

__all__ = ["Telemetry"]
