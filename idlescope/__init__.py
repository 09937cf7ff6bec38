"""idlescope: find dormant accounts in an audit log with Spark.

Every job is a chain of DataFrame transformations. Jobs read an audit log and a directory
export, date each account's last activity, flag the idle ones, and plan safelist-aware
deactivations as tables that an external tool applies.
"""

from idlescope.policy import DEFAULT_POLICY, Policy

__all__ = ["DEFAULT_POLICY", "Policy"]
