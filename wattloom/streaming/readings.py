"""Streaming jobs that maintain tables derived from hourly and daily readings."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wattloom import datasets
from wattloom.functions.hours import hour_count, hour_sum, hour_values
from wattloom.functions.sql import to_aliased_columns
from wattloom.functions.values import present
from wattloom.home import Home
from wattloom.plans.loading.merging import upsert_readings
from wattloom.schema import GRID_DAY_KEY, READING_KEY, READING_VERSION, GRID_ENTITY_CODE
from wattloom.session import checkpoint_to_shared_dir, materialize_as_parquet
from wattloom.streaming.running import StreamingJob

_TOTAL_KEY = ("grid_id", "dataset", "market_date")
_FEED_BITMAP_KEY = ("grid_id", "fetch_date", "word_no")


class DailyTotals(StreamingJob):
    """Maintains totals by grid, dataset and day, using the latest version of each reading.

    The sum of every current reading must be retained indefinitely. That is too large for a state
    store, so the sums are stored in a table and each batch upserts only the affected rows.
    """

    name = "daily_totals"

    def __init__(self, home: Home):
        super().__init__(home)
        self.contributions = home.table("reading_sums", dated_by="market_date")
        self.totals = home.table("daily_totals", dated_by="market_date")

    def start(self, hourly: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query on a stream of `hourly_readings`."""
        reading_sums = hourly.selectExpr(
            *READING_KEY,
            *READING_VERSION,
            f"{hour_count()} AS n_values",
            f"{hour_sum()} AS total",
        )
        return self._start(reading_sums, interval)

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        """Upsert the batch's reading sums and recompute the affected totals."""
        agg_exprs = to_aliased_columns(
            n_entities="count(*)",
            n_values="sum(n_values)",
            day_total="sum(total)",
            last_fetched_at="max(fetched_at)",
        )
        reading_sums = materialize_as_parquet(batch_df)
        upsert_readings(self.contributions, reading_sums)
        affected_sums = self.contributions.matching(reading_sums.select(*_TOTAL_KEY))
        self.totals.upsert(
            affected_sums.groupBy(*_TOTAL_KEY).agg(*agg_exprs), _TOTAL_KEY
        )


def _build_alerts(daily_prices: DataFrame) -> DataFrame:
    exceedance_flags = "transform(prices, price -> price > scarcity_price)"
    return daily_prices.filter("array_max(prices) > scarcity_price").selectExpr(
        *GRID_DAY_KEY,
        "scarcity_price",
        "size(filter(prices, price -> price > scarcity_price)) AS n_hours",
        f"CAST(array_position({exceedance_flags}, true) AS int) AS first_hour",
        "array_max(prices) AS peak_price",
    )


class ScarcityAlerts(StreamingJob):
    """Maintains alerts for the days on which the spot price exceeded the scarcity price.

    Both streams are unioned into one aggregation whose state holds each stream's latest reading
    per day. Unlike a stream-stream join, this supports corrections on either side and retracting
    alerts.
    """

    name = "scarcity_alerts"

    def __init__(self, home: Home):
        super().__init__(home)
        self.alerts = home.table("scarcity_alerts", dated_by="market_date")

    def start(
        self, hourly: DataFrame, daily: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on streams of `hourly_readings` and `daily_readings`."""

        def select_versions(
            df: DataFrame, dataset: str, value_expr: str, alias: str
        ) -> DataFrame:
            grid_readings = df.filter(
                f"dataset = '{dataset}' AND entity_code = '{GRID_ENTITY_CODE}'"
            )
            version_expr = f"struct({', '.join(READING_VERSION)}, {value_expr} AS value) AS {alias}"
            return grid_readings.selectExpr(*GRID_DAY_KEY, version_expr)

        spot = select_versions(hourly, datasets.SPOT_PRICE, hour_values(), "spot")
        scarcity = select_versions(
            daily, datasets.SCARCITY_PRICE, present("daily_value"), "ceiling"
        )
        daily_prices = (
            spot.unionByName(scarcity, allowMissingColumns=True)
            .groupBy(*GRID_DAY_KEY)
            .agg(
                *to_aliased_columns(
                    prices="max(spot).value", scarcity_price="max(ceiling).value"
                )
            )
        )
        return self._start(daily_prices, interval)

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        """Recompute alerts for the updated days, deleting any that no longer apply."""
        updated_days = checkpoint_to_shared_dir(batch_df)
        self.alerts.upsert(
            _build_alerts(updated_days), GRID_DAY_KEY, cleared=updated_days
        )


class FeedFreshness(StreamingJob):
    """Tracks reading counts and arrival lag by grid and fetch date.

    The state stores reading IDs in a bitmap of 64-bit words. A redelivered reading sets the same
    bit, so it is counted once, and partial aggregation combines duplicates before the shuffle.
    """

    name = "feed_freshness"

    def __init__(self, home: Home):
        super().__init__(home)
        self.words = home.table("feed_arrivals", dated_by="fetch_date")

    def start(self, readings: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query on a stream of `daily_readings` or `hourly_readings`."""
        arrivals = readings.selectExpr(
            *GRID_DAY_KEY,
            "date(fetched_at) AS fetch_date",
            "datediff(date(fetched_at), market_date) AS lag_days",
            "shiftright(reading_id, 6) AS word_no",
            "shiftleft(1L, int(reading_id & 63)) AS bit",
        )
        agg_exprs = to_aliased_columns(
            seen="bit_or(bit)",
            late="bit_or(if(lag_days > 1, bit, 0))",
            max_lag_days="max(lag_days)",
            newest_market_date="max(market_date)",
        )
        return self._start(
            arrivals.groupBy(*_FEED_BITMAP_KEY).agg(*agg_exprs), interval
        )

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        """Upsert the updated bitmap words."""
        self.words.upsert(batch_df, _FEED_BITMAP_KEY)

    def days(self) -> DataFrame:
        """Return the current freshness metrics by grid and fetch date."""
        agg_exprs = to_aliased_columns(
            n_readings="sum(bit_count(seen))",
            n_late="sum(bit_count(late))",
            max_lag_days="max(max_lag_days)",
            newest_market_date="max(newest_market_date)",
        )
        return self.words.read().groupBy("grid_id", "fetch_date").agg(*agg_exprs)
