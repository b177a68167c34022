"""Resumable month-by-month backfill of multiple series."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from wattloom.functions.sql import constant_literal, to_aliased_columns, is_in
from wattloom.home import Home
from wattloom.operators.calendar import explode_range_to_months
from wattloom.operators.versions import get_latest_records
from wattloom.plans.extraction.landing import land_changed_months
from wattloom.plans.extraction.requests import plan_calls
from wattloom.schema import CALL_KEY
from wattloom.session import checkpoint_to_shared_dir
from wattloom.sources.catalog import FIRST_YEARS
from wattloom.sources.inputs import create_local_dataframe
from wattloom.sources.responses import ResponseSource, summarize_responses

_SERIES_SCHEMA = "metric_id string, variant_pos int, entity_kind string, grain string, dataset string"


def _first_day(month_index: int) -> date:
    """Return the first day of a month, given its offset from January of year 0."""
    return date(month_index // 12, month_index % 12 + 1, 1)


@dataclass(frozen=True)
class Period:
    """The months from January of `start_year` through `end_month` of `end_year`."""

    start_year: int
    end_year: int
    end_month: int = 12

    def __post_init__(self):
        if self.start_year > self.end_year or not 1 <= self.end_month <= 12:
            raise ValueError(f"{self} holds no month")

    def _months(self) -> range:
        return range(self.start_year * 12, self.end_year * 12 + self.end_month)

    def holds(self, date_col: str) -> str:
        """Return a SQL predicate that checks whether `date_col` falls within the period."""
        (predicate,) = self.steps(date_col, len(self._months()))
        return predicate

    def steps(self, date_col: str, n_months: int) -> list[str]:
        """Split the period into batches of `n_months` and return a SQL date predicate for each."""
        months = self._months()
        batches = (
            months[offset : offset + n_months]
            for offset in range(0, len(months), n_months)
        )
        return [
            f"{date_col} >= DATE'{_first_day(batch.start)}' AND {date_col} < DATE'{_first_day(batch.stop)}'"
            for batch in batches
        ]


def _select_series(catalog: DataFrame, datasets: Sequence[str] | None) -> list[dict]:
    """Collect the catalog rows to extract. This is configuration data, at most a few dozen rows."""
    series = catalog.filter("dataset IS NOT NULL AND grain IN ('hourly', 'daily')")
    if datasets is not None:
        series = series.filter(is_in("dataset", datasets))
    rows = series.select(
        "metric_id", "variant_pos", "entity_kind", "grain", "dataset"
    ).collect()
    unknown = set(datasets or ()) - {row.dataset for row in rows}
    if unknown:
        raise ValueError(
            f"the catalog has no hourly or daily series for {sorted(unknown)}"
        )
    return [row.asDict() for row in rows]


def _plan_backfill_calls(
    grids: DataFrame, series: list[dict], period: Period
) -> DataFrame:
    ranges = (
        grids.select("grid_id")
        .distinct()
        .selectExpr(
            "grid_id",
            f"inline({constant_literal(series, f'array<struct<{_SERIES_SCHEMA}>>')})",
            f"make_date({period.start_year}, 1, 1) AS start_date",
            f"make_date({period.end_year}, {period.end_month}, 1) AS end_date",
        )
    )
    months = explode_range_to_months(ranges).selectExpr(
        "* EXCEPT (start_date, end_date)",
        "month_start AS start_date",
        "month_end AS end_date",
    )
    first_year = (
        f"coalesce({constant_literal(FIRST_YEARS, 'map<string, int>')}[dataset], 0)"
    )
    available_months = months.filter(f"year(start_date) >= {first_year}")
    return plan_calls(available_months).select(*CALL_KEY, "variant_pos", "dataset")


def backfill(
    source: ResponseSource,
    catalog: DataFrame,
    grids: DataFrame,
    period: Period,
    home: Home,
    datasets: Sequence[str] | None = None,
    months_per_step: int = 1,
) -> DataFrame:
    """Backfill `datasets` (by default, all datasets in the catalog) for every grid.

    Usable responses are committed to the `answered_chunks` table after each batch. A rerun fetches
    only the missing calls from `source`; these are listed in the `unanswered_chunks` table. A
    dataset's monthly partition is rewritten, from all its stored responses, only if it has changed.

    Returns a report with one row per grid and series.
    """
    series = _select_series(catalog, datasets)
    planned_calls = checkpoint_to_shared_dir(
        _plan_backfill_calls(grids, series, period)
    )
    call_key = list(CALL_KEY)

    chunks_table = home.table("answered_chunks")
    existing_chunks = chunks_table.read() if chunks_table.exists() else None
    for batch_filter in period.steps("start_date", months_per_step):
        calls = planned_calls.filter(batch_filter).select(*CALL_KEY)
        if existing_chunks is not None:
            calls = calls.join(
                existing_chunks.filter(batch_filter), call_key, "left_anti"
            )
        chunks_table.append(
            get_latest_records(
                summarize_responses(source(calls)), CALL_KEY, ["response_id"]
            )
        )

    responses = chunks_table.read()
    selected_series = create_local_dataframe(
        home.spark, series, _SERIES_SCHEMA
    ).selectExpr("metric_id", "entity_kind", "grain AS endpoint", "dataset")
    responses_to_land = responses.filter(period.holds("start_date")).join(
        selected_series.distinct(), ["metric_id", "entity_kind", "endpoint"]
    )
    dataset_names = {row["dataset"] for row in series}
    land_changed_months(
        responses_to_land, home.landing, home.table("landed_months"), dataset_names
    )

    outcomes = planned_calls.join(responses.drop("body"), call_key, "left")
    unanswered = outcomes.filter("response_id IS NULL").select(*CALL_KEY, "dataset")
    home.table("unanswered_chunks").replace(unanswered)
    return outcomes.groupBy("grid_id", "metric_id", "variant_pos", "dataset").agg(
        *to_aliased_columns(
            n_chunks="count(*)",
            n_unanswered="count_if(response_id IS NULL)",
            n_records="coalesce(sum(n_records), 0)",
            first_date="min(first_date)",
            last_date="max(last_date)",
            value_total="sum(value_total)",
        )
    )
