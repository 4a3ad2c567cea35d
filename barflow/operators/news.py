"""Parse raw news API responses into article records."""

from pyspark.sql import DataFrame

from barflow.functions import json_values
from barflow.functions.dates import from_unix_seconds, parse_news_date
from barflow.functions.literals import is_in
from barflow.functions.series import Series
from barflow.operators.frames import (
    repartition_small_input,
    with_columns,
    with_columns_no_pushdown,
    first_by,
    aggregate_by,
)
from barflow.settings import HTTP_OK, NEWS_KINDS

ARTICLE_KEY = ("symbol", "kind", "link")
ARTICLE_COLUMNS = (*ARTICLE_KEY, "title", "snippet", "date", "source", "image_url")
SEARCH_KEY = ("symbol", "kind")

# Maps article JSON keys in a search response to output column names.
_ARTICLE_FIELDS = {
    "title": "title",
    "link": "link",
    "snippet": "snippet",
    "source": "source",
    "imageUrl": "image_url",
    "date": "date_text",
}
_WIRE_FIELDS = ("id", "datetime", "headline")


def parse_search_pages(pages: DataFrame) -> DataFrame:
    """Return company and industry pages, flagging successful responses with a JSON object body as ``good``."""
    return with_columns_no_pushdown(
        pages.filter(is_in("kind", NEWS_KINDS)),
        symbol="upper(symbol)",
        good=f"status <=> {HTTP_OK} and {json_values.is_json_object('body')}",
    )


def explode_articles(pages: DataFrame) -> DataFrame:
    """Explode the ``good`` pages from ``parse_search_pages`` into one row per article."""
    items_expr = json_values.parse_json_object_array(
        "body", list(_ARTICLE_FIELDS), key="news"
    )
    page_columns = ("ingest_seq", "symbol", "kind", "slice_start", "fetched_at")
    exploded = pages.filter("good").selectExpr(
        *page_columns, f"posexplode({items_expr}) as (index, item)"
    )
    parsed = exploded.filter("item is not null").selectExpr(
        *page_columns,
        "index + 1 as position",
        *(
            f"{json_values.as_text(f'item.{key}')} as {name}"
            for key, name in _ARTICLE_FIELDS.items()
        ),
    )
    with_dates = with_columns(
        with_columns(parsed, plain="lower(trim(date_text))"),
        date=parse_news_date("plain", "fetched_at"),
    )
    return with_dates.drop("plain", "fetched_at")


def parse_page_articles(pages: DataFrame) -> DataFrame:
    """Return all articles from distinct valid search pages, without deduplicating by link."""
    articles = explode_articles(parse_search_pages(repartition_small_input(pages)))
    return articles.select(
        "ingest_seq", "position", "symbol", "kind", *_ARTICLE_FIELDS.values(), "date"
    ).distinct()


def summarise_search_slices(pages: DataFrame) -> DataFrame:
    """Return one row per slice from ``parse_search_pages``, with its search's first failed slice as ``stopped_at``."""
    slices = aggregate_by(pages, [*SEARCH_KEY, "slice_start"], good="bool_or(good)")
    first_failure_expr = Series(SEARCH_KEY, "slice_start").overall(
        "min(if(good, null, slice_start))"
    )
    return with_columns(slices, stopped_at=first_failure_expr).drop("good")


def get_articles_before_failure(pages: DataFrame, slices: DataFrame) -> DataFrame:
    """Return the articles from the slices preceding each search's first failure.

    Later slices are deferred, because storing them would advance the search's resume point past the gap.
    """
    completed_slices = slices.filter("stopped_at is null or slice_start < stopped_at")
    return explode_articles(
        pages.join(completed_slices, [*SEARCH_KEY, "slice_start"], "left_semi")
    )


def build_ingest_report(slices: DataFrame, articles: DataFrame) -> DataFrame:
    """Report each search's first failed slice (``stopped_at``), if any, and its ``unreadable_dates`` count."""
    undated_articles = (
        articles.filter("date is null")
        .select(*SEARCH_KEY, "ingest_seq", "position")
        .distinct()
    )
    combined = slices.unionByName(undated_articles, allowMissingColumns=True)
    return aggregate_by(
        combined,
        SEARCH_KEY,
        stopped_at="min(stopped_at)",
        unreadable_dates="count(position)",
    )


def deduplicate_by_link(articles: DataFrame) -> DataFrame:
    """Keep the first ingested article per symbol, kind and link, in the news store schema."""
    with_links = articles.filter("link is not null").select(
        *ARTICLE_COLUMNS, "ingest_seq", "position"
    )
    deduplicated = first_by(with_links, ARTICLE_KEY, "struct(ingest_seq, position)")
    return with_columns(deduplicated.drop("position"), landed="true")


def normalise_imported_articles(articles: DataFrame) -> DataFrame:
    """Convert legacy articles to the news store schema, keeping the first per symbol, kind and link."""
    with_links = articles.filter("link is not null").select(
        *ARTICLE_COLUMNS, "ingest_seq"
    )
    return with_columns(first_by(with_links, ARTICLE_KEY, "ingest_seq"), landed="false")


def parse_wire_headlines(pages: DataFrame) -> DataFrame:
    """Parse wire pages, keeping the earliest published complete headline per symbol and id."""
    valid_pages = pages.filter(
        f"kind = 'wire' and status = {HTTP_OK} and {json_values.is_json_array('body')}"
    )
    exploded = valid_pages.selectExpr(
        "upper(symbol) as symbol",
        "ingest_seq",
        f"posexplode({json_values.parse_json_object_array('body', _WIRE_FIELDS)}) as (index, item)",
    )
    headlines = exploded.selectExpr(
        "symbol",
        "ingest_seq",
        "index",
        f"{json_values.as_integer('item.id')} as id",
        f"{json_values.as_integer('item.datetime')} as seconds",
        f"{json_values.as_text('item.headline')} as headline",
    ).dropna()
    deduplicated = first_by(
        headlines, ["symbol", "id"], "struct(seconds, ingest_seq, index)"
    )
    return deduplicated.selectExpr(
        "symbol", "id", f"{from_unix_seconds('seconds')} as published_at", "headline"
    )
