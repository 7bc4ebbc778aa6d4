"""Dates that parameterise a cut-off's reconciliation."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class CutoffParams:
    """since: first reservation date charged back; cutoff: the reporting cut-off;
    aged_before: reservations on or before this day count as aged when not
    recovered; early_days: a posting more than this many days before the
    reservation is flagged as early; stale_pending_days: a pending accounting
    document whose oldest reservation is more than this many days before the
    cut-off is escalated."""

    since: dt.date = dt.date(2022, 1, 1)
    cutoff: dt.date = dt.date(2022, 11, 4)
    aged_before: dt.date = dt.date(2022, 3, 31)
    early_days: int = 30
    late_keying_days: int = 3
    stale_pending_days: int = 60


DEFAULT_PARAMS = CutoffParams()
