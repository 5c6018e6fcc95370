"""User-configurable settings: field positions, credit thresholds and the reporting time."""

from dataclasses import astuple, dataclass
from datetime import date, datetime


@dataclass(frozen=True)
class ExportLayout:
    """Zero-based positions of the fields read from an invoice line."""

    amount: int = 65
    due_date: int = 68
    invoice_date: int = 69
    customer_name: int = 75
    customer_id: int = 84

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0:
            raise ValueError(f"field positions count from 0: {self}")


@dataclass(frozen=True)
class CreditPolicy:
    """Thresholds above which a customer is blocked.

    Exceeding `max_exhaustion` (credit utilization: balance / limit) blocks on its own.
    `max_due_share` (due amount / balance) and `max_age_days` block only when both are exceeded.
    """

    max_exhaustion: float = 1.2
    max_due_share: float = 0.3
    max_age_days: int = 30


@dataclass(frozen=True)
class Settings:
    """Parameters shared by all jobs.

    `as_of` is the reporting time, in the ledger's local time. Jobs never read the system clock,
    so reruns with the same settings produce the same results.
    """

    as_of: datetime
    policy: CreditPolicy = CreditPolicy()
    layout: ExportLayout = ExportLayout()

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is not None:
            raise ValueError("as_of is local time and takes no time zone")

    @property
    def today(self) -> date:
        return self.as_of.date()


# By default, jobs report as of the 2021 half-year close.
DEFAULTS = Settings(as_of=datetime(2021, 6, 30, 12))
