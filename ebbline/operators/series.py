"""Time series definitions and window specs for long-format tables."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Series:
    """A time series partitioned by `keys` and sorted by `order`, which is unique within a series.

    A series has at most one row per day, so its length is bounded (about 25,000 rows per century of
    trading) however skewed the raw feed is towards its ticker. This makes a window per series safe,
    and all of these windows share one shuffle.

    `max_rows` declares a tighter bound where one is known. It does not filter rows; it only lets
    the exponential moving averages use a shorter plan. `blocks` names columns that are
    non-decreasing within a series and by which the rows are already sorted. Windows order by those
    first, which avoids a sort.
    """

    keys: tuple[str, ...] = ("ticker",)
    order: str = "date"
    max_rows: int | None = None
    blocks: tuple[str, ...] = ()

    @property
    def ordered(self) -> WindowSpec:
        """Ordered window over the series, for ranking and offset functions."""
        return Window.partitionBy(*self.keys).orderBy(*self.blocks, self.order)

    @property
    def running(self) -> WindowSpec:
        """Window over all rows up to and including the current row."""
        return self.ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @property
    def earlier(self) -> WindowSpec:
        """Window over all rows before the current row."""
        return self.ordered.rowsBetween(Window.unboundedPreceding, -1)

    @property
    def whole(self) -> WindowSpec:
        """Window over the entire series, including following rows."""
        return self.ordered.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def split_by(self, *columns: str) -> "Series":
        """Return a copy with `columns` appended to the partition keys."""
        return replace(self, keys=(*self.keys, *columns))

    def ordinal(self) -> Column:
        """Return the row's 0-based position in its series."""
        return F.row_number().over(self.ordered).cast("bigint") - 1

    def previous(self, column: Column | str, offset: int = 1) -> Column:
        """Return the value of `column` from `offset` rows before the current row."""
        return F.lag(column, offset).over(self.ordered)

    def following(self, column: Column | str, offset: int = 1) -> Column:
        """Return the value of `column` from `offset` rows after the current row."""
        return F.lead(column, offset).over(self.ordered)

    def change(self, column: str) -> Column:
        """Return `column` minus its previous value, or null on the first row."""
        return F.col(column) - self.previous(column)

    def is_latest(self) -> Column:
        """Return whether this is the last row of its series."""
        return self.following(self.order).isNull()

    def latest_rows(self, df: DataFrame) -> DataFrame:
        """Return the last row of each series, regardless of when the series ended."""
        return (
            df.withColumn("_latest", self.is_latest()).filter("_latest").drop("_latest")
        )

    def as_arrays(
        self, df: DataFrame, output_column: str, *value_columns: str
    ) -> DataFrame:
        """Collect each series into one row, with a sorted array of `order` and `value_columns`."""
        sorted_rows = F.sort_array(F.collect_list(F.struct(self.order, *value_columns)))
        # Repartition first: collect_list doesn't shrink the data, so map-side aggregation is wasted.
        return (
            df.repartition(*self.keys)
            .groupBy(*self.keys)
            .agg(sorted_rows.alias(output_column))
        )

    def align_by_position(self, df: DataFrame, derived_df: DataFrame) -> DataFrame:
        """Left-join `derived_df` on the series keys and the 0-based row position `n`."""
        return df.withColumn("n", self.ordinal()).join(
            derived_df, [*self.keys, "n"], "left"
        )


BY_TICKER = Series()
