"""Failed login detection: per-account alerts, attack campaigns, and a daily watchlist."""

from pulseloom.jobs.logins.attacks import login_attack_groups
from pulseloom.jobs.logins.failures import (
    live_login_alerts,
    login_alerts_stream,
    login_fail_bursts,
    login_fail_consecutive,
    login_fail_pairs,
    login_watermarks,
)
from pulseloom.jobs.logins.risk import user_risk_daily
from pulseloom.jobs.logins.takeovers import login_takeover_alerts

__all__ = [
    "live_login_alerts",
    "login_alerts_stream",
    "login_attack_groups",
    "login_fail_bursts",
    "login_fail_consecutive",
    "login_fail_pairs",
    "login_takeover_alerts",
    "login_watermarks",
    "user_risk_daily",
]
