"""One dormancy review: the input tables, the review date and the policy, in one place.

Jobs open a Review over a folder of landed tables and build their plans from its lazily
read inputs. Nothing is read until a job acts; the review date is resolved once.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from idlescope.operators import detection, roster as roster_ops, signals
from idlescope.policy import DEFAULT_POLICY, Policy
from idlescope.sources import tables
from idlescope.sources.audit import flat_events


@dataclasses.dataclass(frozen=True)
class Review:
    spark: SparkSession
    tables_dir: str
    as_of: dt.date | None = None
    policy: Policy = DEFAULT_POLICY

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        tables_dir: str,
        as_of: dt.date | None = None,
        policy: Policy = DEFAULT_POLICY,
    ) -> "Review":
        """Validate the policy before any data is read, then fix the review date (the one
        given, else the day the directory export was taken)."""
        policy.validate()
        return cls(spark, tables_dir, tables.resolve_as_of(spark, tables_dir, as_of), policy)

    @property
    def namespace(self) -> str:
        """Folder for this input's published tables: one set of result tables per input
        folder, so incremental tables never mix events of different logs."""
        folder = self.tables_dir.rstrip("/")
        if "://" not in folder and not folder.startswith("file:"):
            folder = os.path.abspath(folder)
        digest = hashlib.sha1(folder.encode("utf-8")).hexdigest()[:8]
        return f"{folder.rsplit('/', 1)[-1] or 'tables'}-{digest}"

    def with_policy(self, policy: Policy) -> "Review":
        policy.validate()
        return dataclasses.replace(self, policy=policy)

    def with_as_of(self, as_of: dt.date) -> "Review":
        return dataclasses.replace(self, as_of=as_of)

    # inputs
    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.tables_dir, name)

    def audit(self) -> DataFrame:
        return tables.audit_events(self.spark, self.tables_dir)

    def events(self) -> DataFrame:
        return flat_events(self.audit())

    def directory(self) -> DataFrame:
        return tables.directory_users(self.spark, self.tables_dir)

    def roster(self) -> DataFrame:
        return roster_ops.active_roster(self.directory())

    # derived
    def activity(self, events: DataFrame | None = None, **options) -> DataFrame:
        ev = self.events() if events is None else events
        return detection.user_activity(self.roster(), ev, self.as_of, self.policy, **options)

    def candidates(self, events: DataFrame | None = None, **options) -> DataFrame:
        ev = self.events() if events is None else events
        return detection.inactive_candidates(self.roster(), ev, self.as_of, self.policy, **options)

    def logins(self, with_lookback: bool = True) -> DataFrame:
        return signals.counted_logins(self.events(), self.policy, self.as_of if with_lookback else None)
