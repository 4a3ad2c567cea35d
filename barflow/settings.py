"""Column groups and default settings shared by all jobs."""

from dataclasses import dataclass

# Forecast horizons, in trading days, and their corresponding columns.
HORIZONS = (2, 5, 14)
TARGETS = ("return_2", "return_5", "return_14")
FORECAST_COLUMNS = ("predicted_2", "predicted_5", "predicted_14")
RETURN_SIGNALS = ("return_2_signal", "return_5_signal", "return_14_signal")

PRICE_COLUMNS = ("open", "high", "low", "close")
OHLCV_COLUMNS = (*PRICE_COLUMNS, "volume")
CALENDAR_FEATURES = ("year", "month", "day")
CORE_INDICATORS = ("ma20", "rsi14", "atr")

# Features of the return forecasters, in model input order.
BASE_FEATURES = (*OHLCV_COLUMNS, *CALENDAR_FEATURES)
EXTRA_FEATURES = ("dividends", *CORE_INDICATORS)
SIGNAL_FEATURES = (*RETURN_SIGNALS, "confidence")
ALL_FEATURES = (*BASE_FEATURES, *EXTRA_FEATURES, *SIGNAL_FEATURES)

# Features of the next-close price model.
NEXT_CLOSE_FEATURES = (
    "close",
    "volume",
    "ma5",
    "ma10",
    "ma20",
    "rsi14",
    "atr",
    "macd",
    "macd_signal",
    "volatility",
    "price_position",
)

SEQ_LEN = 30
TRAIN_YEARS = 2
TEST_SIZE = 14
TEST_FRACTION = 0.2
# Extra rows added to the holdout period so that it fits the longest input window.
WARM_UP_ROWS = 60
# Fraction of the remaining loss weight assigned to each horizon, shortest horizon first.
WEIGHT_DECAY = 0.7
MAX_EPOCHS = 100
# A column is treated as constant if its standard deviation, relative to its mean, is within floating-point error.
CONSTANT_STDDEV_THRESHOLD = 1e-15

# Hyperparameter grid for the candidate search.
SEARCH_GRID = {
    "weight_decay": (0.7, 0.8, 0.9),
    "projection_size": (32, 64, 128),
    "hidden_size": (64, 128, 256),
    "num_layers": (2, 3, 4),
    "seq_len": (30, 60),
    "lr": (0.0001, 0.0005),
}

MODEL_ALIASES = ("production", "champion", "challenger")

NEWS_KINDS = ("company", "industry")
# Number of preceding days whose news is included when scoring a day, in addition to that day's news.
NEWS_LOOKBACK_DAYS = 7
MAX_SCORER_ATTEMPTS = 10

HTTP_OK = 200
HTTP_RATE_LIMITED = 429


@dataclass(frozen=True)
class EarlyStoppingRule:
    """Stop training after ``patience`` consecutive epochs without improvement.

    ``best`` starts at the first loss. A loss at or below ``best * factor - margin`` replaces it and resets the count.
    """

    patience: int
    factor: float = 1.0
    margin: float = 0.0


RELATIVE_EARLY_STOPPING = EarlyStoppingRule(patience=10, factor=0.999)
ABSOLUTE_EARLY_STOPPING = EarlyStoppingRule(patience=15, margin=0.001)
