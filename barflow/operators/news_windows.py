"""Build trailing news windows for each day and render scoring prompts from them."""

import datetime

from pyspark.sql import DataFrame

from barflow.functions.dates import date_sequence
from barflow.functions.literals import literal, is_in, interpolate_columns
from barflow.operators.frames import (
    with_columns,
    disable_broadcast,
    repartition_by_keys,
    aggregate_by,
)
from barflow.settings import NEWS_KINDS, NEWS_LOOKBACK_DAYS

PROMPT_TEMPLATE = """\
Judge how the headlines below are likely to move the price of $stock over the next 2, 5 and 14 trading days.
They were published from $window_start through $date. Rely on nothing that happened later.

Headlines about the company:
$company_json

Headlines about its industry:
$industry_json

Give each horizon a score from -1 (a strong fall) to 1 (a strong rise). A size of 0.2 is a slight effect and
0.5 a moderate one. Stay cautious, and answer 0 where the headlines are mixed or say little.

Answer with one JSON object and nothing else:
{"stock": "$stock", "date": "$date", "return_2_signal": <-1 to 1>, "return_5_signal": <-1 to 1>,
"return_14_signal": <-1 to 1>, "confidence": <0 to 1>}
"""


def build_instrument_calendar(
    instruments: DataFrame, run_date: datetime.date
) -> DataFrame:
    """Return one row per ``symbol`` and calendar ``date``, from its start date to the day before ``run_date``."""
    dates_expr = date_sequence("start_date", f"{literal(run_date)} - 1")
    return repartition_by_keys(instruments, "symbol").selectExpr(
        "symbol", f"explode({dates_expr}) as date"
    )


def build_news_windows(
    days: DataFrame, articles: DataFrame, lookback_days: int = NEWS_LOOKBACK_DAYS
) -> DataFrame:
    """For each symbol and date in ``days``, collect the articles from that day and the preceding ``lookback_days``.

    Dates are bucketed into periods of the lookback length, and each article is replicated to its own period and
    the next. This turns the range join into an equi-join and reduces skew from high-volume symbols.
    """
    period_expr = f"floor(unix_date(date) / {max(lookback_days, 1)})"
    bucketed_days = repartition_by_keys(
        days.selectExpr("symbol", "date", f"{period_expr} as period"),
        "symbol",
        "period",
    )
    bucketed_articles = articles.filter(
        f"date is not null and {is_in('kind', NEWS_KINDS)}"
    ).selectExpr(
        "symbol",
        "kind",
        "struct(date, ingest_seq, struct(title, date, source) as item) as article",
        f"explode(array({period_expr}, {period_expr} + 1)) as period",
    )
    articles_by_period = aggregate_by(
        bucketed_articles,
        ["symbol", "period"],
        **{
            kind: f"sort_array(collect_list(article) filter (where kind = '{kind}')).item"
            for kind in NEWS_KINDS
        },
    )
    in_window = f"item -> item.date between date - {lookback_days} and date"
    windows = with_columns(
        bucketed_days.join(
            disable_broadcast(articles_by_period), ["symbol", "period"], "left"
        ),
        **{
            f"{kind}_news": f"coalesce(filter({kind}, {in_window}), array())"
            for kind in NEWS_KINDS
        },
    )
    return windows.selectExpr(
        "symbol",
        "date",
        *(f"bigint(size({kind}_news)) as {kind}_count" for kind in NEWS_KINDS),
        *(f"{kind}_news" for kind in NEWS_KINDS),
    )


def signal_prompts(
    pending_days: DataFrame,
    articles: DataFrame,
    lookback_days: int = NEWS_LOOKBACK_DAYS,
) -> DataFrame:
    """Render a scoring prompt for each ``stock`` and ``date`` in ``pending_days``, embedding its news as JSON."""
    windows = build_news_windows(
        pending_days.withColumnRenamed("stock", "symbol"), articles, lookback_days
    )
    prompt_fields = windows.selectExpr(
        "symbol as stock",
        "date",
        f"date - {lookback_days} as window_start",
        *(f"{kind}_count" for kind in NEWS_KINDS),
        *(
            f"to_json({kind}_news, map('ignoreNullFields', 'false')) as {kind}_json"
            for kind in NEWS_KINDS
        ),
    )
    return with_columns(prompt_fields, prompt=interpolate_columns(PROMPT_TEMPLATE))
