"""Run extraction, raw load and feature build as a single job."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from wattloom.functions.hours import hour_mask, hour_sum
from wattloom.functions.sql import literal
from wattloom.functions.values import decimal_value, parse_iso_date
from wattloom.home import Home
from wattloom.plans.extraction.landing import land_series
from wattloom.plans.features.daily import align_measures
from wattloom.plans.features.measures import GRID_MEASURES, Measure
from wattloom.plans.loading.known_series import DAILY_LAYOUT, HOURLY_LAYOUT
from wattloom.plans.loading.raw_folder import load_folder
from wattloom.plans.stages import JobRun
from wattloom.schema import GRID_DAY_KEY
from wattloom.session import checkpoint_to_shared_dir
from wattloom.sources.catalog import builtin_catalog
from wattloom.sources.inputs import create_local_dataframe, ensure_min_partitions
from wattloom.sources.raw_tables import RawTables
from wattloom.sources.responses import answers

_VALUE_FIELDS = HOURLY_LAYOUT.values | DAILY_LAYOUT.values
_READING_SCHEMA = "grid_id bigint, market_date date, dataset string, " + ", ".join(
    f"{name} double" for name in _VALUE_FIELDS
)


def _raw_to_readings(raw_df: DataFrame, dataset: str) -> DataFrame:
    """Cast a raw table to `_READING_SCHEMA`. A single "N/D" makes a raw column string-typed."""
    column_types = dict(raw_df.dtypes)

    def to_double_expr(field: str) -> str:
        if column_types.get(field) == "string":
            return decimal_value(field)
        return f"CAST({field if column_types.get(field) in ('bigint', 'double') else 'NULL'} AS double)"

    return raw_df.selectExpr(
        "CAST(grid_id AS bigint) AS grid_id",
        f"{parse_iso_date('CAST(Date AS string)')} AS market_date",
        f"{literal(dataset)} AS dataset",
        *(
            f"{to_double_expr(field)} AS {name}"
            for name, field in _VALUE_FIELDS.items()
        ),
    )


def features_from_raw(
    tables: RawTables, measures: Sequence[Measure] = GRID_MEASURES
) -> DataFrame:
    """Compute the feature table from raw tables. They are unversioned, so duplicates are summed."""
    raw_dfs = tables.read(measure.dataset for measure in measures)
    reading_dfs = (_raw_to_readings(df, dataset) for dataset, df in raw_dfs.items())
    readings = reduce(
        DataFrame.union,
        reading_dfs,
        create_local_dataframe(tables.spark, [], _READING_SCHEMA),
    )
    reading_totals = readings.filter("market_date IS NOT NULL").selectExpr(
        *GRID_DAY_KEY,
        "dataset",
        f"{hour_sum()} AS hour_total",
        f"{hour_mask()} AS hour_mask",
        "daily_value",
    )
    return align_measures(reading_totals, measures)


def features_from_responses(
    responses: DataFrame, home: Home, measures: Sequence[Measure] = GRID_MEASURES
) -> DataFrame:
    """Land the measures' source series, load them into raw tables and overwrite the feature table.

    An interrupted job resumes from the first incomplete stage. Returns the stored table.
    """
    datasets = sorted({measure.dataset for measure in measures})

    def extract() -> None:
        catalog = builtin_catalog(home.spark).select(
            "metric_id", "entity_kind", "dataset"
        )
        series = catalog.filter(catalog.dataset.isin(datasets))
        matched_responses = responses.join(series, ["metric_id", "entity_kind"])
        land_series(
            ensure_min_partitions(checkpoint_to_shared_dir(answers(matched_responses))),
            home.landing,
            datasets,
        )

    def load() -> None:
        load_folder(home.landing, home.raw, home.unreadable_lines, datasets)

    def build() -> None:
        home.features.replace(features_from_raw(home.raw, measures))

    JobRun(home, "features").finish(extract, load, build)
    return home.features.read()
