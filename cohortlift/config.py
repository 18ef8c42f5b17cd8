"""Run settings shared by every cohort and lifetime-value job."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

# Substring rules that turn an attribution source into a channel name, in
# priority order: the first substring found in the lower-cased source wins.
# Each maps to itself except applifier, which is reported as unity ads.
DEFAULT_CHANNEL_RULES: tuple[tuple[str, str], ...] = (
    ("vungle", "vungle"),
    ("twitter", "twitter"),
    ("tapjoy", "tapjoy"),
    ("supersonic", "supersonic"),
    ("motive", "motive"),
    ("mdotm", "mdotm"),
    ("google", "google"),
    ("facebook", "facebook"),
    ("crossinstall", "crossinstall"),
    ("chartboost", "chartboost"),
    ("applovin", "applovin"),
    ("applift", "applift"),
    ("applifier", "unity ads"),
    ("appia", "appia"),
    ("adcolony", "adcolony"),
)

# Exact renames that put ad-network names from the spend feed into the
# vocabulary of the attribution feed.
DEFAULT_NETWORK_ALIASES: tuple[tuple[str, str], ...] = (
    ("apple_search", "ios search ads"),
    ("applifier", "unity ads"),
    ("supersonic", "ironsource"),
)

# The nine top-revenue markets of the standard report, and its two platforms.
STANDARD_MARKETS: tuple[str, ...] = (
    "United States",
    "Germany",
    "France",
    "Australia",
    "Canada",
    "Italy",
    "Sweden",
    "Switzerland",
    "Netherlands",
)
STANDARD_PLATFORMS: tuple[str, ...] = ("Android", "iOS")


@dataclass(frozen=True)
class FitBounds:
    """Box constraints and fixed values of the Gompertz curve y = A*exp(-B*C^ln(x))."""

    a_low: float = 40000.0
    a_high: float = 40000.0
    b_low: float = 11.0
    b_high: float = 13.0
    c_low: float = 0.90
    c_high: float = 0.93

    def __post_init__(self) -> None:
        for low, high, name in (
            (self.a_low, self.a_high, "A"),
            (self.b_low, self.b_high, "B"),
            (self.c_low, self.c_high, "C"),
        ):
            if low > high:
                raise ValueError(f"inverted bounds for {name}: {low} > {high}")


# Segment curves: A fixed at 40000, the bounds of the live job.
SEGMENT_FIT_BOUNDS = FitBounds()
# Cohort curves of the channel report: a low-value tier for cohorts whose
# largest ARPI is at most 0.4, and a normal tier that also frees A.
LOW_VALUE_FIT_BOUNDS = FitBounds(20000.0, 20000.0, 13.5, 14.5, 0.90, 0.94)
NORMAL_FIT_BOUNDS = FitBounds(40000.0, 50000.0, 11.0, 13.0, 0.90, 0.93)
LOW_VALUE_MAX_ARPI = 0.4


@dataclass(frozen=True)
class LtvConfig:
    """Parameters of one run.

    as_of         the run day; cohorts are the install dates of the trailing
                  ``window_days`` days up to it (inclusive lower bound, no upper bound)
    app_id        bundle id whose attribution rows count as installs
    horizon       last age (days since install) reported in cohort tables
    max_age       activity after this age is not read (retention 0, revenue flat)
    epsilon       added to installs in the ARPI denominator
    segment       grouping columns of every cohort figure
    alignment     'reference' books a returning user one day early for every
                  cohort but a segment's first (the classic triangle rotation);
                  'calendar' books on the true day
    paid_only     count only paid users in installs and retention
    zero_fill     a matured revenue cell without purchases is 0, not NULL
    ties          'all' keeps every first touch tied on time; 'first' keeps one
    x_mode        'rank' fits the sorted mean ARPI against its rank, 'age' against age
    floor_date    optional earliest cohort date
    markets       optional country names to keep (profiles after the per-user
                  choice, and daily-active-user rows)
    platforms     optional platforms to keep, likewise
    """

    as_of: dt.date = dt.date(2024, 4, 30)
    app_id: str = "com.example.tidewalk"
    window_days: int = 97
    horizon: int = 97
    max_age: int = 90
    epsilon: float = 0.01
    segment: tuple[str, ...] = ("country_name", "platform")
    alignment: str = "reference"
    paid_only: bool = False
    zero_fill: bool = False
    ties: str = "all"
    x_mode: str = "rank"
    floor_date: dt.date | None = None
    markets: tuple[str, ...] | None = None
    platforms: tuple[str, ...] | None = None
    channel_rules: tuple[tuple[str, str], ...] = DEFAULT_CHANNEL_RULES
    network_aliases: tuple[tuple[str, str], ...] = DEFAULT_NETWORK_ALIASES
    fit_bounds: FitBounds = field(default_factory=FitBounds)
    forecast_horizon: int = 365
    #: Added to the age before a cohort's curve is read; see forecast_arpi.
    forecast_age_shift: int = 0
    roi_ages: tuple[int, ...] = (7, 30, 90)
    fee_factor: float = 0.7
    run_ts: dt.datetime | None = None

    def __post_init__(self) -> None:
        if self.alignment not in ("reference", "calendar"):
            raise ValueError(f"alignment must be 'reference' or 'calendar', got {self.alignment!r}")
        if self.ties not in ("all", "first"):
            raise ValueError(f"ties must be 'all' or 'first', got {self.ties!r}")
        if self.x_mode not in ("rank", "age"):
            raise ValueError(f"x_mode must be 'rank' or 'age', got {self.x_mode!r}")
        if self.max_age > self.horizon:
            raise ValueError("max_age cannot exceed horizon")

    @property
    def window_start(self) -> dt.date:
        """Earliest install date of a cohort."""
        start = self.as_of - dt.timedelta(days=self.window_days)
        if self.floor_date is not None and self.floor_date > start:
            return self.floor_date
        return start

    def with_(self, **changes) -> "LtvConfig":
        return replace(self, **changes)


DEFAULT_CONFIG = LtvConfig()
