"""Parameters of the jobs, as frozen dataclasses.

Defaults are the trading rules the jobs were built for: NSE index options, a
09:15-15:30 market day, a 15:45 tick-capture cut-off and the Indian F&O fee schedule
of the time. They are market rules that change over time, so every job takes them as
arguments instead of reading constants.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import time
from decimal import Decimal


@dataclass(frozen=True)
class SessionHours:
    """Clock times of the exchange day, in exchange wall time."""

    capture_open: time = time(9, 15)  # first tick kept by the archive
    capture_close: time = time(15, 45)  # last tick kept by the archive, inclusive
    market_open: time = time(9, 15)  # first bar start
    market_close: time = time(15, 30)  # end of the last bar; options expire at this time
    last_5minute_bar: time = time(15, 25)  # start of the last 5-minute bar of a day


@dataclass(frozen=True)
class IndexNames:
    """Index underlyings, the tradingsymbol of their index row, and lookup aliases."""

    # underlying name -> tradingsymbol of its index row on NSE
    index_rows: tuple[tuple[str, str], ...] = (("NIFTY", "NIFTY 50"), ("BANKNIFTY", "NIFTY BANK"))
    # underlying name -> alternative cash symbols tried when the name itself is not listed
    aliases: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("NIFTY", ("NIFTY 50", "NIFTY50")),
        ("BANKNIFTY", ("NIFTY BANK", "NIFTYBANK")),
    )

    @property
    def index_symbols(self) -> list[str]:
        return [sym for _, sym in self.index_rows]

    @property
    def index_underlyings(self) -> list[str]:
        return [name for name, _ in self.index_rows]


@dataclass(frozen=True)
class CostRates:
    """Round-trip charges of one option spread leg pair (buy and sell)."""

    brokerage_per_order: Decimal = Decimal("20")
    orders_per_round_trip: int = 2
    securities_tax_on_sell: Decimal = Decimal("0.0005")
    exchange_on_turnover: Decimal = Decimal("0.00053")
    gst_on_brokerage_and_exchange: Decimal = Decimal("0.18")
    regulator_on_turnover: Decimal = Decimal("0.000001")
    stamp_on_buy: Decimal = Decimal("0.00003")


@dataclass(frozen=True)
class PremiumBandParams:
    """Premium bands as fractions of spot; the divisor turns spot into a premium scale.

    ``fixed`` replaces the fractions with absolute bands ((buy_min, buy_max), (sell_min,
    sell_max)), as earlier versions of the strategy used.
    """

    buy_low: Decimal = Decimal("0.6")
    buy_high: Decimal = Decimal("0.9")
    sell_low: Decimal = Decimal("0.1")
    sell_high: Decimal = Decimal("0.2")
    divisor: Decimal = Decimal("17")
    fixed: tuple[tuple[int, int], tuple[int, int]] | None = None


@dataclass(frozen=True)
class ScreenParams:
    """Option-chain screening and sizing."""

    min_days: int = 10
    max_days: int = 30
    top_buys: int = 3
    buy_lots: int = 2
    sell_lots: int = 1
    multiplier: int = 1
    reprice_bid_weight: Decimal = Decimal("0.7")
    reprice_ask_weight: Decimal = Decimal("0.3")
    seed: str = "spread-pick"
    bands: PremiumBandParams = field(default_factory=PremiumBandParams)
    mark_policy: str = "mid_or_last"  # mid, mid_or_last or two_sided
    positive_spread_only: bool = True  # drop candidates whose ask - bid is not above 0


# Screening of earlier strategy versions, newest first: wider bands and 10-20 days, then
# fixed premium bands of 750-1000 (buy) and 100-300 (sell); neither drops non-positive
# spreads. A plain mid reprice is reprice weights of 0.5 and 0.5.
SCREEN_WIDE_BANDS = dict(
    max_days=20,
    positive_spread_only=False,
    bands=PremiumBandParams(buy_low=Decimal("0.65"), buy_high=Decimal("1.1"), sell_low=Decimal("0.1"), sell_high=Decimal("0.25")),
)
SCREEN_FIXED_BANDS = dict(max_days=20, positive_spread_only=False, bands=PremiumBandParams(fixed=((750, 1000), (100, 300))))


@dataclass(frozen=True)
class RiskParams:
    """Entry gate: margin floor and the open-risk admission rule."""

    margin_floor: Decimal = Decimal("130000")
    loss_limit: int = 1_000_000
    attempts_per_day: int = 4
    default_avg_loss: int = 75_000


@dataclass(frozen=True)
class MonitorParams:
    """Stale-feed alerting."""

    silence_seconds: int = 300
    cooldown_seconds: int = 600
    observe_until: time = time(15, 45)
    exchange_utc_offset_minutes: int = 330  # exchange wall time = UTC + 05:30; used by the live stream clock


@dataclass(frozen=True)
class ChunkParams:
    """History request chunk sizes in days."""

    disjoint_days: tuple[tuple[str, int], ...] = (("day", 1500), ("5minute", 70), ("minute", 55), ("60minute", 55))
    shared_days: int = 99


SESSION = SessionHours()
INDEX = IndexNames()
COSTS = CostRates()
SCREEN = ScreenParams()
RISK = RiskParams()
MONITOR = MonitorParams()
CHUNKS = ChunkParams()
