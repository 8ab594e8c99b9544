"""Business rules as frozen parameters: bounds, bins, rates, weights and labels.

Operators take these as arguments; the module-level instances are the bank's
standing rules.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Bins:
    """Right-closed bins ``(edges[i], edges[i + 1]]`` labelled ``labels[i]``."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.edges) != len(self.labels) + 1:
            raise ValueError("need exactly one more edge than labels")
        if list(self.edges) != sorted(self.edges):
            raise ValueError("edges must ascend")


# Report bands (right-closed edges and their labels).
AGE_BANDS = Bins((17, 29, 39, 49, 59, 100), ("18-29", "30-39", "40-49", "50-59", "60+"))
BALANCE_BANDS = Bins(
    (-1, 0, 50000, 100000, 150000, 1000000), ("Zero", "1-50K", "50-100K", "100-150K", "150K+")
)
TENURE_BANDS = Bins((-1, 2, 5, 8, 15), ("0-2 yrs", "3-5 yrs", "6-8 yrs", "9+ yrs"))
LIFE_STAGES = Bins((0, 34, 59, 150), ("Young Professional", "Established", "Senior"))


@dataclass(frozen=True)
class ClipBounds:
    """Plausible ranges; values outside are pulled to the nearest bound."""

    age: tuple[int, int] = (18, 100)
    credit_score: tuple[float, float] = (300.0, 850.0)
    tenure: tuple[int, int] = (0, 15)
    money_floor: float = 0.0


CLIP_BOUNDS = ClipBounds()

# Allowed categories checked by validation.
ALLOWED_GEOGRAPHY = ("France", "Germany", "Spain")
ALLOWED_GENDER = ("Male", "Female")

# Value segment labels.
HIGH_VALUE = "High-Value"
MEDIUM_VALUE = "Medium-Value"
LOW_VALUE = "Low-Value"
VALUE_SEGMENTS = (HIGH_VALUE, MEDIUM_VALUE, LOW_VALUE)


@dataclass(frozen=True)
class SegmentRule:
    """Balance quantile levels behind the value segments and the premium flag."""

    low_level: float = 0.25
    high_level: float = 0.75
    premium_level: float = 0.9
    multi_product_min: int = 2


SEGMENT_RULE = SegmentRule()


@dataclass(frozen=True)
class RevenueRates:
    """Yearly revenue model: interest margin, flat fee per product, card income,
    and a multiplier by activity flag (an unlisted flag gives no revenue)."""

    balance_margin: float = 0.02
    fee_per_product: float = 200.0
    card_income: float = 120.0
    activity_multiplier: tuple[tuple[int, float], ...] = ((1, 1.15), (0, 1.0))


REVENUE_RATES = RevenueRates()


@dataclass(frozen=True)
class RiskWeights:
    """Additive churn-risk score; a term whose input is null adds nothing."""

    inactive: int = 2
    single_product: int = 2
    senior_age: int = 1
    senior_age_from: int = 50
    zero_balance: int = 1
    include_zero_balance: bool = True


CHURN_RISK = RiskWeights()
RETENTION_RISK = RiskWeights(include_zero_balance=False)


@dataclass(frozen=True)
class PropensityModel:
    """Fixed logistic churn model; nothing is fitted."""

    intercept: float = -2.6
    age_coef: float = 0.045
    age_center: float = 38.0
    inactive: float = 0.9
    single_product: float = 0.55
    many_products: float = -0.9
    germany: float = 0.5
    female: float = 0.15
    balance_coef: float = -0.0000035
    balance_center: float = 97000.0


PROPENSITY = PropensityModel()


@dataclass(frozen=True)
class WealthTiers:
    """Balance thresholds of the wealth tier shown with the top balances."""

    tiers: tuple[tuple[float, str], ...] = field(
        default=((150000.0, "Ultra High Net Worth"), (100000.0, "High Net Worth"))
    )
    default: str = "Affluent"


WEALTH_TIERS = WealthTiers()

# Histogram bin counts of the exploratory charts.
HISTOGRAM_BINS = (("Age", 30), ("Balance", 40), ("CreditScore", 30))
