"""Names of the raw datasets, as they appear in landing folders and in the readings tables."""

# Hourly, per grid.
GENERATION = "generacion_sistema"
IDEAL_GENERATION = "generacion_ideal_sistema"
LOSSES = "perdidas_sistema"
DEMAND = "dema_real"
EXPORTS = "exportaciones"
IMPORTS = "importaciones"
SPOT_PRICE = "precio_bolsa_nacional"
MAX_OFFER_PRICE = "precio_oferta_despacho_maximo"

# Hourly, per plant or company.
PLANT_GENERATION = "generacion_planta_recurso"
PLANT_IDEAL_GENERATION = "generacion_ideal_planta_recurso"
AVAILABILITY = "disponibilidad_real"
OFFER_PRICE = "precio_oferta_despacho"
FUEL = "consumo_combustible_MBTU"
EMISSIONS = "emisiones_CO2eq"
COMPANY_DEMAND = "dema_real_agente"

# Daily, per grid.
STORED_ENERGY = "volumen_util_energia_sistema"
STORAGE_CAPACITY = "capacidad_util_energia"
INFLOW = "aportes_energia_sistema"
HISTORICAL_MEAN_INFLOW = "aportes_energia_sistema_media_historica"
SCARCITY_PRICE = "precio_escasez"

# Daily, per plant, reservoir or river.
RATED_POWER = "capacidad_efectiva_neta"
RESERVOIR_ENERGY = "volumen_util_energia_planta"
RESERVOIR_CAPACITY = "capacidad_util_energia_embalse"
RIVER_INFLOW = "aportes_energia_sistema_rio"
RIVER_HISTORICAL_MEAN_INFLOW = "aportes_energia_rio_media_historica"
RIVER_FLOW = "aportes_caudal"
RIVER_HISTORICAL_MEAN_FLOW = "aportes_caudal_media_historica"
