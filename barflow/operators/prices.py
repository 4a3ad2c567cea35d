"""Clean and deduplicate raw price and dividend feeds into bars."""

from pyspark.sql import DataFrame, SparkSession

from barflow.functions.dates import to_exchange_date
from barflow.functions.numbers import finite_or_null
from barflow.operators.frames import first_by, nullify_non_finite, aggregate_by
from barflow.settings import OHLCV_COLUMNS

BAR_KEY = ("symbol", "bar_size", "ts")
_DAILY_BAR_SIZE = "'1d'"


def deliveries(feed: DataFrame, *extra_columns: str) -> DataFrame:
    """Return valid price feed rows with ``extra_columns``, without deduplicating. Supports streaming input.

    Daily bars fetched on their own date are dropped, since that day was still incomplete.
    """
    complete_bars = feed.filter(
        f"ts is not null and (bar_size <> {_DAILY_BAR_SIZE} or date(ts) < date(fetched_at))"
    )
    return nullify_non_finite(
        complete_bars.selectExpr(
            "upper(symbol) as symbol",
            "bar_size",
            "ts",
            *OHLCV_COLUMNS,
            "ingest_seq",
            *extra_columns,
        )
    )


def clean_intraday_feed(feed: DataFrame, *extra_columns: str) -> DataFrame:
    return deliveries(feed.filter(f"bar_size <> {_DAILY_BAR_SIZE}"), *extra_columns)


def clean_daily_feed(feed: DataFrame) -> DataFrame:
    daily_bars = deliveries(feed.filter(f"bar_size = {_DAILY_BAR_SIZE}"))
    return daily_bars.selectExpr(
        "symbol", "date(ts) as date", *OHLCV_COLUMNS, "ingest_seq"
    )


def deduplicate_bars(bars: DataFrame) -> DataFrame:
    """Keep the first ingested row per symbol, bar size and timestamp, without merging values across duplicates."""
    return first_by(bars, BAR_KEY, "ingest_seq")


def deduplicate_dividends(dividend_feed: DataFrame) -> DataFrame:
    """Keep the first ingested dividend per symbol and exchange-local date. Amounts are never summed."""
    date_expr = to_exchange_date(
        "ex_time", "exchange_tz", _get_supported_timezones(dividend_feed.sparkSession)
    )
    dividends = dividend_feed.filter("ex_time is not null").selectExpr(
        "upper(symbol) as symbol",
        f"{date_expr} as date",
        f"{finite_or_null('dividends')} as dividends",
        "ingest_seq",
    )
    return first_by(dividends, ["symbol", "date"], "ingest_seq").drop("ingest_seq")


def _get_supported_timezones(spark: SparkSession) -> list[str]:
    """Return the IANA time zones that Spark supports; converting to any other would fail the job."""
    zone_ids = getattr(spark._jvm, "java.time.ZoneId").getAvailableZoneIds()
    # Java omits these three fixed-offset zones from its list, but Spark supports them.
    return sorted({*zone_ids.toString().strip("[]").split(", "), "EST", "HST", "MST"})


def filter_tracked_days(df: DataFrame, instruments: DataFrame) -> DataFrame:
    """Keep each tracked instrument's rows from its ``start_date`` on. ``df`` must be unique by symbol and date."""
    tracked = df.join(instruments.select("symbol", "start_date"), "symbol").filter(
        "date >= start_date"
    )
    return tracked.drop("start_date")


def build_tracked_bars(
    daily_bars: DataFrame, instruments: DataFrame, dividend_feed: DataFrame
) -> DataFrame:
    """Keep the first ingested bar from ``clean_daily_feed`` per tracked symbol and date, and join its dividend."""
    bars = filter_tracked_days(
        first_by(daily_bars, ["symbol", "date"], "ingest_seq"), instruments
    )
    return bars.join(deduplicate_dividends(dividend_feed), ["symbol", "date"], "left")


def get_new_bars(
    stored_bars: DataFrame,
    feed: DataFrame,
    instruments: DataFrame,
    dividend_feed: DataFrame,
) -> DataFrame:
    """Return the daily bars in the feed that are newer than each instrument's latest stored date."""
    latest_dates = aggregate_by(stored_bars, ["symbol"], latest_date="max(date)")
    start_dates = instruments.join(latest_dates, "symbol", "left").selectExpr(
        "symbol", "coalesce(latest_date + 1, start_date) as start_date"
    )
    return build_tracked_bars(clean_daily_feed(feed), start_dates, dividend_feed)
