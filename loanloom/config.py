"""The report period and the bank's business rules, shared by all jobs."""

import calendar
from dataclasses import dataclass, replace
from datetime import date, timedelta

# Product codes that the bank excludes from risk reporting.
EXCLUDED_PRODUCTS = (
    1205,
    1206,
    1207,
    1210,
    1223,
    1224,
    1237,
    1238,
    1239,
    1240,
    1241,
    1242,
    1244,
    1248,
    1258,
    1269,
    1288,
    1289,
    1291,
)


def end_of_month(day: date, months_ahead: int = 0) -> date:
    """Return the last day of the month ``months_ahead`` months after the month of ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + months_ahead, 12)
    return date(year, month + 1, calendar.monthrange(year, month + 1)[1])


@dataclass(frozen=True)
class ReportConfig:
    """Report period and business rule settings.

    Attributes:
        first_day: first day of the report period.
        last_day: last day of the report period, inclusive.
        excluded_products: products excluded from all reports and ignored when identifying repeat clients.
        missed_payment_days: inclusive range of days after a due date; a payment counts as missed
            if arrears start within this range.
        bucket_edges: inclusive upper bound on overdue days for each delinquency bucket after ``0``;
            a final bucket covers everything above the last edge.
        classified_reserve_types: reserve classes that count as classified assets.
        lawyer_type: officer type code for lawyers.
        collector_type: officer type code for collectors.
    """

    first_day: date = date(2025, 7, 1)
    last_day: date = date(2026, 6, 30)
    excluded_products: tuple[int, ...] = EXCLUDED_PRODUCTS
    missed_payment_days: tuple[int, int] = (1, 15)
    bucket_edges: tuple[int, ...] = (30, 60, 90)
    classified_reserve_types: tuple[int, ...] = (4, 5, 6)
    lawyer_type: int = 5
    collector_type: int = 6

    def __post_init__(self) -> None:
        if self.first_day > self.last_day:
            raise ValueError(
                f"the report period starts on {self.first_day}, after its end {self.last_day}"
            )
        if self.missed_payment_days[0] > self.missed_payment_days[1]:
            raise ValueError(
                f"missed_payment_days must not be reversed: {self.missed_payment_days}"
            )
        edges = (0, *self.bucket_edges)
        if len(edges) < 2 or list(edges) != sorted(set(edges)):
            raise ValueError(
                f"bucket_edges must be positive and rising: {self.bucket_edges}"
            )

    def with_lead_in(self, months: int) -> "ReportConfig":
        """Return a copy whose period starts on the first of the month ``months`` earlier, for lookback measures."""
        return replace(
            self, first_day=end_of_month(self.first_day, -months).replace(day=1)
        )

    @property
    def month_ends(self) -> list[date]:
        """The last day of every month that overlaps the period."""
        month_span = (
            (self.last_day.year - self.first_day.year) * 12
            + self.last_day.month
            - self.first_day.month
        )
        return [
            end_of_month(self.first_day, offset) for offset in range(month_span + 1)
        ]

    @property
    def opening_month_end(self) -> date:
        """The month end before the period, used as the baseline for its first month."""
        return end_of_month(self.first_day, -1)

    @property
    def closing_month_end(self) -> date:
        """The period's last month end, used as the as-of date of the current loan book."""
        return end_of_month(self.last_day)

    @property
    def book_month_ends(self) -> list[date]:
        """The opening month end, followed by the period's month ends."""
        return [self.opening_month_end, *self.month_ends]

    @property
    def last_judged_due_date(self) -> date:
        """The latest due date whose missed-payment window is fully observed by the end of the period."""
        return self.last_day - timedelta(days=self.missed_payment_days[1])

    @property
    def buckets(self) -> list[str]:
        """Labels of the delinquency buckets, from best to worst."""
        range_labels = [
            f"{low + 1}-{high}"
            for low, high in zip((0, *self.bucket_edges), self.bucket_edges)
        ]
        return ["0", *range_labels, f"{self.bucket_edges[-1]}+"]


DEFAULTS = ReportConfig()
