"""Window expressions over time series."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Series:
    """A time series window specification: partition keys and an ordering column.

    All expressions built from the same ``Series`` share a single shuffle and sort.
    """

    keys: tuple[str, ...]
    order: str

    def within(self, column: str) -> "Series":
        """Return a copy with ``column`` added to the partition keys."""
        return Series((*self.keys, column), self.order)

    def _over(self, frame: str = "") -> str:
        return (
            f"over (partition by {', '.join(self.keys)} order by {self.order} {frame})"
        )

    def earlier(self, value: str, offset: int = 1) -> str:
        return f"lag({value}, {offset}) {self._over()}"

    def later(self, value: str, offset: int = 1) -> str:
        return f"lead({value}, {offset}) {self._over()}"

    def row_number(self) -> str:
        return f"row_number() {self._over()}"

    def position(self) -> str:
        """Return the row number as a bigint, starting at 1 for the oldest row."""
        return f"bigint({self.row_number()})"

    def from_end(self) -> str:
        """Return the reverse row number, starting at 1 for the newest row."""
        return f"({self.overall('count(*)')} + 1 - {self.position()})"

    def overall(self, aggregate: str) -> str:
        """Evaluate an aggregate over the whole window partition, repeating the result on each row."""
        return f"{aggregate} {self._over('rows between unbounded preceding and unbounded following')}"

    def running(self, aggregate: str) -> str:
        """Evaluate a cumulative aggregate up to and including the current row."""
        return f"{aggregate} {self._over('rows unbounded preceding')}"

    def trailing(self, aggregate: str, window_size: int) -> str:
        """Evaluate an aggregate over at most the last ``window_size`` rows, including the current row."""
        return f"{aggregate} {self._over(f'rows {window_size - 1} preceding')}"

    def rolling(self, function: str, value: str, window_size: int) -> str:
        """Evaluate ``function(value)`` over the last ``window_size`` rows, or null if any is missing or null."""
        is_full_window = (
            f"{self.trailing(f'count({value})', window_size)} = {window_size}"
        )
        return f"if({is_full_window}, {self.trailing(f'{function}({value})', window_size)}, null)"

    def filled(self, value: str) -> str:
        """Forward-fill nulls with the last non-null value."""
        return self.running(f"last({value}, true)")

    def last_before(self, value: str) -> str:
        """Return the last non-null value before the current row."""
        return f"last({value}, true) {self._over('rows between unbounded preceding and 1 preceding')}"


# A symbol has one daily bar per date, so a daily window partition has at most 366 rows per year
# regardless of table size. Intraday series have no such bound; see ``operators.long_series``.
DAILY = Series(("symbol",), "date")
INTRADAY = Series(("symbol", "bar_size"), "ts")
