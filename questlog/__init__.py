"""questlog: game telemetry analytics on Spark.

Cleans a raw player event log (registrations, logins, logouts, purchases), derives sessions and
play time, converts revenue to US dollars and builds a star schema of daily per-player and
per-country statistics, all with the DataFrame API so that Catalyst plans the work.
"""

from questlog.rules import AS_CODED, CORRECTED, Rules

__all__ = ["AS_CODED", "CORRECTED", "Rules"]
