"""Forecast and cost coefficients, in one frozen object.

The defaults are the fixed response and cost constants of the pricing model:
how search position moves per point of ad pressure, how impressions grow with
pressure and with a better position, how cart conversion rises and order
conversion falls with pressure, and the per-unit fixed cost, redemption share
and price elasticity used when the sources carry nothing better.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class ForecastParams:
    # Search position gained per point of pressure above yesterday's pressure.
    position_slope: float = 0.85
    # Impressions grow by pressure / 180 ...
    impressions_pressure_divisor: float = 180.0
    # ... and by (100 - position) / 250 for a better position.
    impressions_position_divisor: float = 250.0
    # Cart conversion gained per point of pressure.
    cr1_slope: float = 0.00035
    # Order conversion lost per point of pressure.
    cr2_slope: float = 0.00005
    # Fixed cost added to every unit.
    base_fixed_cost_per_unit: float = 0.5
    # Share of ordered value that is paid for; None keeps the row's own value.
    redemption_override: float | None = None
    # Fixed cost per unit used in profit; None keeps the row's own value.
    fixed_cost_override: float | None = None
    # Default redemption share carried by every cleaned sales row.
    redemption_prct: str = "0.9"
    # Constant price elasticity attached to every first price.
    price_elasticity: int = -3

    def with_changes(self, **changes) -> ForecastParams:
        return replace(self, **changes)


DEFAULT_PARAMS = ForecastParams()

# Candidate pressures evaluated by default: every integer percent 0..100.
DEFAULT_PRESSURE_GRID: tuple[int, ...] = tuple(range(101))

# Named parameter sets compared by the sensitivity report.
SENSITIVITY_SCENARIOS: dict[str, ForecastParams] = {
    "base": DEFAULT_PARAMS,
    "fixed_cost_2": DEFAULT_PARAMS.with_changes(fixed_cost_override=2.0),
    "redemption_0_7": DEFAULT_PARAMS.with_changes(redemption_override=0.7),
    "position_slope_1_2": DEFAULT_PARAMS.with_changes(position_slope=1.2),
}
