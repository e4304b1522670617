"""Business parameters for a pipeline run."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import UTC, date, datetime


def utc_now() -> datetime:
    """Return the current UTC time, truncated to seconds."""
    return datetime.now(UTC).replace(microsecond=0)


@dataclass(frozen=True)
class Settings:
    """Run parameters that, together with the input data, fully determine the output.

    Attributes:
        run_time: Reference time for load timestamps, age bands and deadlines, which makes runs reproducible.
        strict: Fail a stage on an invalid value, a duplicate log sequence number (LSN) or a deposit ID present in
            both deposit sources, instead of rejecting the row.
        null_key_percent: Maximum percentage of rows with a null key per file, or per hour of a stream.
        enforce_null_key_gate: Fail the silver stage when a file exceeds ``null_key_percent``.
        enforce_sequence_gate: Fail the silver stage on any duplicate LSN, including those in invalid rows.
        carry_balance: Carry the previous balance forward when a CDC event has none, instead of defaulting to zero.
        signup_wait_days: Number of days that facts may wait for a late-arriving client signup.
        lookback_days: Lookback window within which late-arriving vendor rows still update the daily totals.
        token_salt: Secret salt prepended to PII values before hashing, to protect against dictionary attacks.
    """

    run_time: datetime = field(default_factory=utc_now)
    strict: bool = False
    null_key_percent: float = 2
    enforce_null_key_gate: bool = False
    enforce_sequence_gate: bool = False
    carry_balance: bool = False
    signup_wait_days: int = 7
    lookback_days: int = 7
    token_salt: str = field(default="", repr=False)

    def __post_init__(self) -> None:
        if self.run_time.tzinfo is None:
            raise ValueError("run_time needs a time zone")

    @property
    def run_date(self) -> date:
        """The UTC date of the run."""
        return self.run_time.astimezone(UTC).date()
