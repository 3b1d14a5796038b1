"""The three risk rules and the limits they enforce."""

from dataclasses import dataclass
from decimal import Decimal

POSITION_LIMIT = "position_limit"
EXPOSURE_CAP = "exposure_cap"
TRADE_FREQUENCY = "trade_frequency"
RULES = (POSITION_LIMIT, EXPOSURE_CAP, TRADE_FREQUENCY)


@dataclass(frozen=True)
class Limits:
    """Firm-wide risk limits. A value is a breach only if it is strictly above its limit.

    Attributes:
        position: maximum net end-of-day position per trader and symbol, in units.
        exposure: maximum value of a single trade.
        frequency: maximum trades per trader in any trailing 60-minute window within a day.
    """

    position: int = 5_000
    exposure: int | Decimal = 5_000_000
    frequency: int = 10

    def by_rule(self) -> dict[str, int | Decimal]:
        return {
            POSITION_LIMIT: self.position,
            EXPOSURE_CAP: self.exposure,
            TRADE_FREQUENCY: self.frequency,
        }


DEFAULT_LIMITS = Limits()
