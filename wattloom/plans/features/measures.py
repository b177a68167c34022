"""Source dataset and aggregation definitions for feature table columns."""

from dataclasses import dataclass
from enum import Enum

from wattloom import datasets


class Reduction(Enum):
    """The aggregation applied to a day's readings across all entities."""

    SUM = "sum"
    """The sum of all hours; 0 if readings exist but all values are missing."""

    OVER_24 = "over_24"
    """The sum of all hours divided by 24, so missing hours count as 0. Used to average prices."""

    HOURLY_MEAN = "hourly_mean"
    """The mean of the hourly totals, over hours in which at least one entity has a value."""

    VALUE = "value"
    """The sum of daily values; null if there are none."""


@dataclass(frozen=True)
class Measure:
    """A feature table column. With `zero_fill`, days without data get 0 instead of null."""

    name: str
    dataset: str
    reduction: Reduction
    zero_fill: bool = False

    @property
    def is_hourly(self) -> bool:
        """Whether the measure is computed from hourly rather than daily readings."""
        return self.reduction is not Reduction.VALUE


# The feature table's columns, in order. Exports, imports and emissions are not reported on days
# when there are none, so these three are zero-filled.
GRID_MEASURES = (
    Measure("generacion_sistema_daily", datasets.GENERATION, Reduction.SUM),
    Measure("generacion_ideal_sistema_daily", datasets.IDEAL_GENERATION, Reduction.SUM),
    Measure("perdidas_sistema_daily", datasets.LOSSES, Reduction.SUM),
    Measure(
        "volumen_util_energia_sistema_daily", datasets.STORED_ENERGY, Reduction.VALUE
    ),
    Measure(
        "emisiones_sistema_daily", datasets.EMISSIONS, Reduction.SUM, zero_fill=True
    ),
    Measure("aportes_energia_sistema_daily", datasets.INFLOW, Reduction.VALUE),
    Measure(
        "aportes_energia_mediahist_sistema_daily",
        datasets.HISTORICAL_MEAN_INFLOW,
        Reduction.VALUE,
    ),
    Measure(
        "capacidad_util_energia_sistema_daily",
        datasets.STORAGE_CAPACITY,
        Reduction.VALUE,
    ),
    Measure("demanda_real_sistema_daily", datasets.DEMAND, Reduction.SUM),
    Measure(
        "exportaciones_sistema_daily", datasets.EXPORTS, Reduction.SUM, zero_fill=True
    ),
    Measure(
        "importaciones_sistema_daily", datasets.IMPORTS, Reduction.SUM, zero_fill=True
    ),
    Measure("precio_bolsa_sistema_daily", datasets.SPOT_PRICE, Reduction.OVER_24),
    Measure("precio_escasez_sistema_daily", datasets.SCARCITY_PRICE, Reduction.VALUE),
    Measure("comsumo_combustible_daily", datasets.FUEL, Reduction.SUM),
    Measure("disponibilidad_real_daily", datasets.AVAILABILITY, Reduction.HOURLY_MEAN),
)

PLANT_MEASURES = (
    Measure("generation", datasets.PLANT_GENERATION, Reduction.SUM),
    Measure("ideal_generation", datasets.PLANT_IDEAL_GENERATION, Reduction.SUM),
    Measure("fuel", datasets.FUEL, Reduction.SUM),
    Measure("emissions", datasets.EMISSIONS, Reduction.SUM, zero_fill=True),
    Measure("availability", datasets.AVAILABILITY, Reduction.HOURLY_MEAN),
    Measure("offer_price", datasets.OFFER_PRICE, Reduction.HOURLY_MEAN),
    Measure("rated_power", datasets.RATED_POWER, Reduction.VALUE),
)

HOUR_MEASURES = (
    Measure("generation", datasets.GENERATION, Reduction.SUM),
    Measure("ideal_generation", datasets.IDEAL_GENERATION, Reduction.SUM),
    Measure("losses", datasets.LOSSES, Reduction.SUM),
    Measure("emissions", datasets.EMISSIONS, Reduction.SUM, zero_fill=True),
    Measure("demand", datasets.DEMAND, Reduction.SUM),
    Measure("exports", datasets.EXPORTS, Reduction.SUM, zero_fill=True),
    Measure("imports", datasets.IMPORTS, Reduction.SUM, zero_fill=True),
    Measure("spot_price", datasets.SPOT_PRICE, Reduction.SUM),
    Measure("fuel", datasets.FUEL, Reduction.SUM),
    Measure("availability", datasets.AVAILABILITY, Reduction.SUM),
)
