"""The dormancy policy: which audit events count as activity and how long is too long."""

from __future__ import annotations

import dataclasses
import datetime as dt

# Names of the audit actions by which a person signs in.
DEFAULT_LOGIN_ACTIONS = (
    "login",
    "tokenLogin",
    "samlLogin",
    "oidcBrowserLogin",
    "jwtLogin",
    "mfaLogin",
    "certLogin",
)

# Actions that provision an account (the onboarding date of a never-seen user).
DEFAULT_PROVISIONING_ACTIONS = ("add", "createUser")


@dataclasses.dataclass(frozen=True)
class Policy:
    """Settings of one dormancy review.

    inactivity_days: an account idle for at least this many calendar days is flagged.
    lookback_days: how far back successful logins are searched; must exceed the threshold,
        otherwise a login between the two would never be seen and its owner flagged.
    login_actions / provisioning_actions: exact, case-sensitive action names.
    service, account_workspace, success_status: the audit service read, the workspace id
        that means "account level", and the HTTP status of a successful event.
    """

    inactivity_days: int = 90
    lookback_days: int = 100
    login_actions: tuple[str, ...] = DEFAULT_LOGIN_ACTIONS
    provisioning_actions: tuple[str, ...] = DEFAULT_PROVISIONING_ACTIONS
    service: str = "accounts"
    account_workspace: str = "0"
    success_status: int = 200

    def __post_init__(self) -> None:
        object.__setattr__(self, "login_actions", tuple(self.login_actions))
        object.__setattr__(self, "provisioning_actions", tuple(self.provisioning_actions))
        self.validate()

    def validate(self) -> "Policy":
        if self.inactivity_days < 0:
            raise ValueError("inactivity_days must not be negative")
        if self.lookback_days <= self.inactivity_days:
            raise ValueError("lookback_days must exceed inactivity_days")
        if not self.login_actions:
            raise ValueError("login_actions must not be empty")
        if not self.provisioning_actions:
            raise ValueError("provisioning_actions must not be empty")
        return self

    def replace(self, **changes) -> "Policy":
        return dataclasses.replace(self, **changes)

    def without_login_action(self, action: str) -> "Policy":
        return self.replace(login_actions=tuple(a for a in self.login_actions if a != action))

    def lookback_start(self, as_of: dt.date) -> dt.date:
        """First event_date inside the login lookback (inclusive)."""
        return as_of - dt.timedelta(days=self.lookback_days)


DEFAULT_POLICY = Policy()
