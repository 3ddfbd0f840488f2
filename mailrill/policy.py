"""Business constants of the email pipeline, gathered in one frozen object.

Jobs take a :class:`Policy` so a deployment can change a status set or a
window without touching code; :data:`DEFAULT_POLICY` holds the values the
production service uses.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from datetime import datetime, timezone

# Status ids of the status table: 1 queued, 2 scheduled, 3 sent, 4 delivered,
# 5 delivery_delayed, 6 complained, 7 bounced, 8 clicked, 9 opened,
# 10 failed, 11 processing.
QUEUED, SCHEDULED, SENT, DELIVERED, DELIVERY_DELAYED = 1, 2, 3, 4, 5
COMPLAINED, BOUNCED, CLICKED, OPENED, FAILED, PROCESSING = 6, 7, 8, 9, 10, 11


@dataclass(frozen=True)
class Policy:
    # Queue statuses a status sync may still change.
    open_statuses: tuple[int, ...] = (2, 3, 4, 5, 10, 11)
    # Event statuses that take part in ranking, with their priority (1 wins):
    # bounced and complained 1, clicked 2, opened 3, delivered 4, delivery_delayed 5.
    priorities: tuple[tuple[int, int], ...] = ((7, 1), (6, 1), (8, 2), (9, 3), (4, 4), (5, 5))
    # How far back a queue email is still reconciled, in calendar months.
    lookback_months: int = 6
    # Work caps of one capped status-sync run.
    candidate_cap: int = 10_000
    update_cap: int = 3_000
    # The at-risk reactivation category and the statuses that show its email went out.
    campaign_category: int = 43
    campaign_sent_statuses: tuple[int, ...] = (4, 6, 7, 8, 9)
    # Length of the reactivation bonus window, in days.
    bonus_days: int = 7
    # Users who engaged once, but not for so many days, are at risk.
    lapsed_days: int = 60
    # Final queue statuses (a sync never changes them).
    final_statuses: tuple[int, ...] = (6, 7, 8, 9)

    @property
    def rankable_statuses(self) -> tuple[int, ...]:
        return tuple(status for status, _ in self.priorities)


DEFAULT_POLICY = Policy()

def run_time() -> datetime:
    """What jobs take as now: the instant in ``MAILRILL_AS_OF`` (ISO-8601), for runs over archived tables, else the clock's."""
    fixed = os.environ.get("MAILRILL_AS_OF")
    return datetime.fromisoformat(fixed) if fixed else datetime.now(timezone.utc)


@dataclass(frozen=True)
class SigningConfig:
    """How webhook deliveries are signed: header names, tolerance and secret."""

    secret: str = field(repr=False)
    tolerance_seconds: int = 300
    id_header: str = "svix-id"
    timestamp_header: str = "svix-timestamp"
    signature_header: str = "svix-signature"
    signature_version: str = "v1"


def configured_signing() -> SigningConfig:
    """Signing with the secret in ``MAILRILL_SIGNING_SECRET``; there is no default, as anyone could sign with a known one."""
    secret = os.environ.get("MAILRILL_SIGNING_SECRET")
    if not secret:
        raise ValueError("pass a SigningConfig, or set MAILRILL_SIGNING_SECRET to the provider's webhook secret")
    return SigningConfig(secret=secret)
