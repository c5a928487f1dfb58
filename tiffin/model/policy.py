"""Payout rates, and compatibility flags that reproduce amounts paid under the legacy rules."""

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Tier:
    """A courier pay tier that starts at an average rating of ``from_rating``.

    Each delivery earns ``percent`` of its order total or ``minimum``, whichever is greater.
    """

    from_rating: Decimal
    percent: int
    minimum: int


# Courier pay tiers, lowest first.
PAY_TIERS = (
    Tier(Decimal("0"), percent=5, minimum=100),
    Tier(Decimal("4"), percent=7, minimum=150),
    Tier(Decimal("4.5"), percent=8, minimum=175),
    Tier(Decimal("4.9"), percent=10, minimum=200),
)

# Year range supported by the warehouse, and maximum length of a delivery service key.
FIRST_YEAR, LAST_YEAR = 2022, 2499
MAX_KEY_LENGTH = 24


@dataclass(frozen=True)
class Policy:
    """Payout calculation settings. Every load into a warehouse must use the same policy.

    Attributes:
        fee_share: Fraction of the order total retained as a processing fee.
        tip_share: Fraction of each tip paid to the courier.
        tiers: Courier pay tiers, lowest first.
        swap_bonuses: Swap bonuses earned and bonuses spent in settlements.
        ignore_price_changes: Do not create a product version when only the price changes.
        ignore_status_changes: Ignore an order's status change until its user, restaurant or date also changes.
        ignore_sum_corrections: Keep the first order total received for each delivery and order.
        cap_tier_by_delivery: Check a tier's upper bound against the individual delivery's rating.
    """

    fee_share: Decimal = Decimal("0.25")
    tip_share: Decimal = Decimal("0.95")
    tiers: tuple[Tier, ...] = PAY_TIERS
    swap_bonuses: bool = False
    ignore_price_changes: bool = False
    ignore_status_changes: bool = False
    ignore_sum_corrections: bool = False
    cap_tier_by_delivery: bool = False


STANDARD = Policy()
LEGACY = Policy(
    swap_bonuses=True,
    ignore_price_changes=True,
    ignore_status_changes=True,
    ignore_sum_corrections=True,
    cap_tier_by_delivery=True,
)
