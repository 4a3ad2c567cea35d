"""Plans for stored news articles and the signals scored from them."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from barflow.jobs import signals as jobs
from barflow.operators import keywords, profiles, signals
from barflow.operators import news_windows as windows
from barflow.plans import SNAPSHOT_DATE
from barflow.sources.inputs import InputReader
from barflow.workspace import Workspace


def keyword_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each article against the keywords of the search that returned it, to identify off-topic results."""
    read = InputReader(spark, data_dir).read
    return keywords.match_search_keywords(read("news_articles"), read("instruments"))


def company_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the headlines that mention each instrument, regardless of the symbol they are stored under."""
    read = InputReader(spark, data_dir).read
    return keywords.find_company_mentions(read("news_articles"), read("instruments"))


def news_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of articles and instruments per news source and year."""
    return profiles.summarise_news_coverage(
        InputReader(spark, data_dir).read("news_articles")
    )


def news_windows(
    spark: SparkSession, data_dir: str, run_date: datetime.date = SNAPSHOT_DATE
) -> DataFrame:
    """For each instrument and calendar day, collect the news from that day and the previous seven days."""
    read = InputReader(spark, data_dir).read
    return windows.build_news_windows(
        windows.build_instrument_calendar(read("instruments"), run_date),
        read("news_articles"),
    )


def signal_backfill_plan(
    spark: SparkSession, data_dir: str, run_date: datetime.date = SNAPSHOT_DATE
) -> DataFrame:
    """Return the missing, incomplete and new days that still need scoring for each instrument."""
    read = InputReader(spark, data_dir).read
    return signals.find_pending_days(
        read("instruments"), read("news_signals"), run_date
    )


def signal_prompts(
    spark: SparkSession, data_dir: str, run_date: datetime.date = SNAPSHOT_DATE
) -> DataFrame:
    """Build a scoring prompt, including the past week's news, for each day that still needs a signal."""
    pending_days_df = signal_backfill_plan(spark, data_dir, run_date)
    return windows.signal_prompts(
        pending_days_df, InputReader(spark, data_dir).read("news_articles")
    )


def validate_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorer reply with its validation result and, if valid, its parsed signal values."""
    return jobs.validate_replies(Workspace.scratch(spark, data_dir))


def generate_signals(
    spark: SparkSession, data_dir: str, run_date: datetime.date = SNAPSHOT_DATE
) -> DataFrame:
    """Generate new signals from landed replies, stopping at each instrument's first day without a valid reply."""
    return jobs.generate_signals(Workspace.scratch(spark, data_dir), run_date)


def signal_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well the signals predicted subsequent returns, per symbol and horizon."""
    read = InputReader(spark, data_dir).read
    return signals.compute_signal_accuracy(read("news_signals"), read("daily_bars"))


def learn_news_scorer(
    spark: SparkSession, data_dir: str, run_date: datetime.date = SNAPSHOT_DATE
) -> DataFrame:
    """Compare this year's stored signals with the predictions of a scorer trained on previous years."""
    return jobs.learn_news_scorer(
        Workspace.scratch(spark, data_dir), run_date.replace(month=1, day=1)
    )


def score_news_learned(
    spark: SparkSession, data_dir: str, run_date: datetime.date = SNAPSHOT_DATE
) -> DataFrame:
    """Score each pending day with a model trained on all stored signals instead of a language model."""
    workspace = Workspace.scratch(spark, data_dir)
    jobs.learn_news_scorer(workspace, cutoff=run_date)
    return jobs.score_news_learned(workspace, run_date)
