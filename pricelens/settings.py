"""Estimation parameters.

Every threshold of the estimation job lives in one frozen dataclass so that a
run can be repeated with other values (stricter qualification, another
interval width) without touching the operators.
"""

from __future__ import annotations

from dataclasses import dataclass
from statistics import NormalDist

# Degrees of freedom used for the interval's critical value. The estimator
# uses a fixed, large value rather than n - 2, so the interval is essentially
# a normal one for every product.
INTERVAL_DOF = 10_000

# Two-sided 95% Student-t critical value at 10,000 degrees of freedom, to
# full double precision.
T_CRITICAL_95 = 1.960201239890626


def t_critical(confidence: float, dof: int = INTERVAL_DOF) -> float:
    """Two-sided Student-t critical value for ``confidence`` and ``dof``.

    Uses the Cornish-Fisher expansion of the t quantile in powers of 1/dof
    (Abramowitz and Stegun 26.7.5), which is exact to double precision for
    the large degrees of freedom used here. Computed once on the driver and
    passed to Spark as a literal.
    """
    if not 0.0 < confidence < 1.0:
        raise ValueError(f"confidence must lie in (0, 1), got {confidence}")
    if confidence == 0.95 and dof == INTERVAL_DOF:
        return T_CRITICAL_95
    p = 1.0 - (1.0 - confidence) / 2.0
    z = NormalDist().inv_cdf(p)
    v = float(dof)
    g1 = (z**3 + z) / 4.0
    g2 = (5 * z**5 + 16 * z**3 + 3 * z) / 96.0
    g3 = (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384.0
    g4 = (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160.0
    return z + g1 / v + g2 / v**2 + g3 / v**3 + g4 / v**4


@dataclass(frozen=True)
class EstimationSettings:
    """Thresholds of one estimation run.

    min_observations / min_price_points: a product is estimated only with at
    least this many cleaned rows and distinct prices.
    min_r2: an estimate is well fit when its R-squared reaches this value.
    elastic_threshold: an estimate is elastic when its absolute slope is
    strictly above this value.
    reliable_low / reliable_high: a well-fit slope inside this closed range is
    reliable (negative and not an outlier from thin price variation).
    confidence / dof: width of the slope's interval.
    """

    min_observations: int = 12
    min_price_points: int = 3
    min_r2: float = 0.05
    elastic_threshold: float = 1.0
    reliable_low: float = -10.0
    reliable_high: float = -0.05
    confidence: float = 0.95
    dof: int = INTERVAL_DOF
    ranking_size: int = 5
    critical_value: float | None = None

    def __post_init__(self) -> None:
        if self.critical_value is None:
            object.__setattr__(self, "critical_value", t_critical(self.confidence, self.dof))
        if self.reliable_low > self.reliable_high:
            raise ValueError("reliable_low must not exceed reliable_high")


DEFAULT_SETTINGS = EstimationSettings()

# Stricter run: 30 rows, 4 prices, R-squared 0.10, slopes in [-5, -0.1] and a
# 90% interval.
STRICT_SETTINGS = EstimationSettings(
    min_observations=30,
    min_price_points=4,
    min_r2=0.10,
    reliable_low=-5.0,
    reliable_high=-0.1,
    confidence=0.90,
)

# Version tag written beside every stored estimates table.
SCHEMA_VERSION = "1.0"
