"""Catalog of the market service's metrics and their maximum date range per API call."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from wattloom import datasets
from wattloom.schema import TABLE_SCHEMAS
from wattloom.sources.inputs import create_local_dataframe

DAYS_PER_CALL = 30
DAYS_PER_ANNUAL_CALL = 366
# The API returns only one day of rated power per call.
SINGLE_DAY_METRIC = "CapEfecNeta"

DAYS_PER_CALL_EXPR = f"""CASE
    WHEN grain = 'annual' THEN {DAYS_PER_ANNUAL_CALL}
    WHEN grain = 'daily' AND metric_id = '{SINGLE_DAY_METRIC}' THEN 1
    ELSE {DAYS_PER_CALL}
END"""

# The service's six reference lists, as (metric id, entity kind, landing dataset).
REFERENCE_LISTS = (
    ("ListadoMetricas", "Sistema", "listado_metricas"),
    ("ListadoRecursos", "Sistema", "listado_recursos_plantas"),
    ("ListadoRios", "Sistema", "listado_rios"),
    ("ListadoEmbalses", "Sistema", "listado_embalses"),
    ("ListadoAgentes", "Sistema", "listado_empresas_agentes"),
    ("ListadoAGPE", "Agente", "listado_autogeneradores"),
)

# The service's time series, as (metric id, entity kind, grain, target dataset or None, label).
# Order matters: requests select a variant by its zero-based position among the metric's entries.
BUILTIN_SERIES = (
    ("Gene", "Sistema", "hourly", datasets.GENERATION, "Generation"),
    ("Gene", "Recurso", "hourly", datasets.PLANT_GENERATION, "Generation"),
    ("DemaCome", "Sistema", "hourly", None, "Commercial demand"),
    ("DemaCome", "Agente", "hourly", None, "Commercial demand"),
    ("AporEner", "Sistema", "daily", datasets.INFLOW, "Inflow"),
    ("AporEner", "Rio", "daily", datasets.RIVER_INFLOW, "Inflow"),
    ("PrecEscaAct", "Sistema", "daily", None, "Scarcity activation price"),
    ("ConsCombustibleMBTU", "Recurso", "hourly", datasets.FUEL, "Fuel use"),
    ("PrecOferDesp", "Recurso", "hourly", datasets.OFFER_PRICE, "Offer price"),
    ("PrecBolsNaci", "Sistema", "hourly", datasets.SPOT_PRICE, "Spot price"),
    ("MaxPrecOferNal", "Sistema", "hourly", datasets.MAX_OFFER_PRICE, "Highest offer"),
    ("RestAliv", "Sistema", "hourly", None, "Constraint costs after relief"),
    ("GeneIdea", "Sistema", "hourly", datasets.IDEAL_GENERATION, "Ideal dispatch"),
    (
        "GeneIdea",
        "Recurso",
        "hourly",
        datasets.PLANT_IDEAL_GENERATION,
        "Ideal dispatch",
    ),
    ("VoluUtilDiarEner", "Sistema", "daily", datasets.STORED_ENERGY, "Stored energy"),
    (
        "VoluUtilDiarEner",
        "Embalse",
        "daily",
        datasets.RESERVOIR_ENERGY,
        "Stored energy",
    ),
    ("RemuRealIndiv", "Sistema", "daily", None, "Reliability payments"),
    (
        "CapEfecNeta",
        "Sistema",
        "annual",
        None,
        "Rated power of thermal plants by month",
    ),
    ("CapEfecNeta", "Recurso", "daily", datasets.RATED_POWER, "Rated power"),
    ("VentContEner", "Sistema", "hourly", None, "Bilateral sales"),
    ("VentContEner", "Agente", "hourly", None, "Bilateral sales"),
    ("CompContEner", "Sistema", "hourly", None, "Bilateral purchases"),
    ("CompContEner", "Agente", "hourly", None, "Bilateral purchases"),
    ("CompBolsNaciEner", "Sistema", "hourly", None, "Spot purchases"),
    ("CompBolsNaciEner", "Agente", "hourly", None, "Spot purchases"),
    (
        "PrecPromContRegu",
        "Sistema",
        "daily",
        None,
        "Mean bilateral price, regulated market",
    ),
    (
        "PrecPromContNoRegu",
        "Sistema",
        "daily",
        None,
        "Mean bilateral price, free market",
    ),
    ("ConsCombAprox", "RecursoComb", "hourly", None, "Estimated fuel use"),
    ("EmisionesCO2", "RecursoComb", "hourly", None, "Carbon dioxide emissions"),
    ("EmisionesCH4", "RecursoComb", "hourly", None, "Methane emissions"),
    ("EmisionesN2O", "RecursoComb", "hourly", None, "Nitrous oxide emissions"),
    (
        "EmisionesCO2Eq",
        "Recurso",
        "hourly",
        datasets.EMISSIONS,
        "CO2-equivalent emissions",
    ),
    ("factorEmisionCO2e", "Sistema", "hourly", None, "Emission factor"),
    ("ImpoEner", "Sistema", "hourly", datasets.IMPORTS, "Imports"),
    ("DemaOR", "Agente", "hourly", None, "Demand of network operators"),
    ("PerdidasEner", "Sistema", "hourly", datasets.LOSSES, "Losses"),
    ("DemaSIN", "Sistema", "daily", None, "Demand of the interconnected grid"),
    ("DemaNoAtenProg", "Area", "daily", None, "Planned outages"),
    ("DemaNoAtenProg", "Subarea", "daily", None, "Planned outages"),
    ("DemaNoAtenNoProg", "Area", "daily", None, "Unplanned outages"),
    ("DemaNoAtenNoProg", "Subarea", "daily", None, "Unplanned outages"),
    (
        "CapaUtilDiarEner",
        "Sistema",
        "daily",
        datasets.STORAGE_CAPACITY,
        "Storage capacity",
    ),
    (
        "CapaUtilDiarEner",
        "Embalse",
        "daily",
        datasets.RESERVOIR_CAPACITY,
        "Storage capacity",
    ),
    (
        "AporEnerMediHist",
        "Sistema",
        "daily",
        datasets.HISTORICAL_MEAN_INFLOW,
        "Usual inflow",
    ),
    (
        "AporEnerMediHist",
        "Rio",
        "daily",
        datasets.RIVER_HISTORICAL_MEAN_INFLOW,
        "Usual inflow",
    ),
    ("GeneSeguridad", "Recurso", "hourly", None, "Generation for grid security"),
    ("GeneFueraMerito", "Recurso", "hourly", None, "Generation out of merit order"),
    ("ObligEnerFirme", "Recurso", "daily", None, "Firm energy obligations"),
    ("FAZNI", "Sistema", "daily", None, "Off-grid areas levy"),
    ("PRONE", "Sistema", "daily", None, "Network normalisation levy"),
    ("FAER", "Sistema", "daily", None, "Rural electrification levy"),
    ("ExpoEner", "Sistema", "hourly", datasets.EXPORTS, "Exports"),
    ("AporCaudal", "Rio", "daily", datasets.RIVER_FLOW, "River flow"),
    (
        "AporCaudalMediHist",
        "Rio",
        "daily",
        datasets.RIVER_HISTORICAL_MEAN_FLOW,
        "Usual river flow",
    ),
    ("DemaReal", "Sistema", "hourly", datasets.DEMAND, "Demand"),
    ("DemaReal", "Agente", "hourly", datasets.COMPANY_DEMAND, "Demand"),
    ("PrecEsca", "Sistema", "daily", datasets.SCARCITY_PRICE, "Scarcity price"),
    ("DispoReal", "Recurso", "hourly", datasets.AVAILABILITY, "Available power"),
)

# First available year of each dataset that has a shorter history than the rest.
FIRST_YEARS = {datasets.EMISSIONS: 2017}


def builtin_catalog(spark: SparkSession) -> DataFrame:
    """Return `BUILTIN_SERIES` as a `metric_catalog` table for deployments without their own."""
    variant_counts = Counter()
    rows = []
    for metric_id, entity_kind, grain, dataset, label in BUILTIN_SERIES:
        rows.append(
            {
                "metric_id": metric_id,
                "variant_pos": variant_counts[metric_id],
                "variant_no": variant_counts[metric_id],
                "metric_label": label,
                "entity_kind": entity_kind,
                "grain": grain,
                "dataset": dataset,
            }
        )
        variant_counts[metric_id] += 1
    return create_local_dataframe(spark, rows, TABLE_SCHEMAS["metric_catalog"])
