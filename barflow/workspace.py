"""Table definitions and storage locations for a deployment."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from barflow.models.run_records import RUNS_SCHEMA
from barflow.operators.features import build_processed_table
from barflow.operators.frames import with_columns, nullify_non_finite, union_all
from barflow.operators.metric_log import METRIC_KEY, METRICS_SCHEMA
from barflow.operators.news import normalise_imported_articles
from barflow.operators.signals import SIGNAL_KEY
from barflow.session import new_scratch_path
from barflow.settings import CORE_INDICATORS, NEWS_KINDS, SIGNAL_FEATURES, TARGETS
from barflow.sources.bucketed import BucketedTable
from barflow.sources.inputs import InputReader, empty_table
from barflow.sources.lookups import bloom_filter_options
from barflow.sources.schemas import INPUT_SCHEMAS, double_columns_ddl
from barflow.sources.stored_table import (
    StoredTable,
    partition_by_bucket,
    partition_by_month,
)

DAY_KEY = ("symbol", "date")
# An article's date is not part of its key, so news is partitioned by symbol rather than by month.
_NEWS_PARTITION_EXPR = partition_by_bucket("symbol", 32)
# Look up runs by hash bucket rather than by ID to bound the broadcast size.
_RUN_BUCKET_EXPR = partition_by_bucket("run_id", 1 << 23)

# Imported bars have a null ingest_seq, imported articles are not flagged as landed, and imported signals
# have origin 'stored'. Later merges use these markers to decide which rows they may overwrite.
_PRICES_SCHEMA = f"{INPUT_SCHEMAS['daily_bars']}, ingest_seq bigint"
_NEWS_SCHEMA = f"{INPUT_SCHEMAS['news_articles']}, landed boolean"
_SIGNALS_SCHEMA = f"{INPUT_SCHEMAS['news_signals']}, origin string, attempt int"
_PROCESSED_SCHEMA = (
    f"{INPUT_SCHEMAS['daily_bars']}, year int, month int, day int, "
    f"{double_columns_ddl(CORE_INDICATORS)}, {double_columns_ddl(TARGETS)}, {double_columns_ddl(SIGNAL_FEATURES)}"
)


class Workspace:
    """The tables that jobs maintain under ``root``, and their read-only source tables in ``inputs``.

    Prices, news, signals, runs and the registry are seeded from the corresponding input tables, or start empty
    if those are missing. The processed table is seeded with features computed from the stored prices and signals.
    """

    def __init__(self, spark: SparkSession, inputs: str, root: str):
        self.spark = spark
        self.inputs = InputReader(spark, inputs)
        self.root = str(root).rstrip("/")
        self.prices = BucketedTable(
            spark,
            f"{self.root}/prices",
            DAY_KEY,
            _PRICES_SCHEMA,
            self._imported_prices,
            partition_by_month(),
        )
        self.news = {kind: self._news_store(kind) for kind in NEWS_KINDS}
        self.signals = self.table(
            "signals",
            SIGNAL_KEY,
            _SIGNALS_SCHEMA,
            self._imported_signals,
            partition_by_month(),
        )
        self.processed = BucketedTable(
            spark,
            f"{self.root}/processed",
            DAY_KEY,
            _PROCESSED_SCHEMA,
            self.fresh_features,
        )
        self.runs = StoredTable(
            spark,
            f"{self.root}/runs",
            ("symbol", "run_id"),
            RUNS_SCHEMA,
            self._imported_runs,
            sieve=_RUN_BUCKET_EXPR,
        )
        self.registry = self.table(
            "registry",
            ("symbol", "log_seq"),
            INPUT_SCHEMAS["registry_log"],
            partial(self.inputs.read, "registry_log"),
        )
        self.metrics = StoredTable(
            spark,
            f"{self.root}/metrics",
            METRIC_KEY,
            METRICS_SCHEMA,
            sieve=_RUN_BUCKET_EXPR,
        )

    @classmethod
    def scratch(cls, spark: SparkSession, inputs: str) -> "Workspace":
        """Create a workspace in the cluster's shared scratch directory, for runs that need no persistent state."""
        return cls(spark, inputs, new_scratch_path(spark, "workspace"))

    def table(
        self,
        name: str,
        key: Sequence[str],
        schema: str | None = None,
        initial: Callable[[], DataFrame] | None = None,
        partition: str | None = None,
    ) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.root}/{name}", key, schema, initial, partition
        )

    def stores(self) -> list[StoredTable]:
        """Return the tables that are updated incrementally and therefore benefit from compaction."""
        return [
            self.prices,
            *self.news.values(),
            self.signals,
            self.processed,
            self.runs,
            self.registry,
            self.metrics,
        ]

    def registered_runs(self, log: DataFrame | None = None) -> DataFrame:
        """Return the runs registered in ``log`` (default: the current registry), plus a few from hash collisions.

        Most runs are candidates that were never registered. They are filtered out on read, before any shuffle.
        """
        return self.runs.read_like(
            (self.registry.read() if log is None else log).filter("action = 'register'")
        )

    def articles(self) -> DataFrame:
        """Return the union of the stored company and industry news."""
        return union_all(table.read() for table in self.news.values())

    def articles_to_score(self) -> DataFrame:
        """Return the stored news, plus imported articles excluded from it because of a null or duplicate link."""
        if not self.inputs.has("news_articles"):
            return self.articles().drop("landed")
        return self.inputs.read("news_articles").unionByName(
            self.articles().filter("landed").drop("landed")
        )

    def fresh_features(self) -> DataFrame:
        """Recompute the processed table's rows from the currently stored prices and signals."""
        return build_processed_table(self.prices.read(), self.signals.read())

    def _news_store(self, kind: str) -> StoredTable:
        path = f"{self.root}/{kind}_news"
        load_imported = partial(self._imported_news, kind)
        return StoredTable(
            self.spark,
            path,
            ("symbol", "link"),
            _NEWS_SCHEMA,
            load_imported,
            _NEWS_PARTITION_EXPR,
            bloom_filter_options("link"),
        )

    def _imported_prices(self) -> DataFrame:
        return with_columns(
            nullify_non_finite(self.inputs.read("daily_bars")),
            ingest_seq="bigint(null)",
        )

    def _imported_news(self, kind: str) -> DataFrame:
        return normalise_imported_articles(
            self.inputs.read("news_articles").filter(f"kind = '{kind}'")
        )

    def _imported_signals(self) -> DataFrame:
        signals_df = nullify_non_finite(self.inputs.read("news_signals"))
        return with_columns(
            signals_df, stock="upper(stock)", origin="'stored'", attempt="int(null)"
        )

    def _imported_runs(self) -> DataFrame:
        return self.inputs.read("model_runs").unionByName(
            empty_table(self.spark, RUNS_SCHEMA), allowMissingColumns=True
        )
