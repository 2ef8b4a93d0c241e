"""Replay the screen point-in-time for past runs and compare their alerts."""

from collections.abc import Iterator, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ebbline.functions.grids import array_literal, rows_literal
from ebbline.functions.readings import integer_mean, last_rsi
from ebbline.functions.signals import is_oversold
from ebbline.operators import screen
from ebbline.operators.bars import (
    BAR_KEY,
    FEED_PRECEDENCE,
    filter_feed_by_date,
    get_valid_records,
)
from ebbline.operators.newest import get_latest_per_key
from ebbline.operators.series import Series
from ebbline.operators.universe import filter_eligible
from ebbline.settings import RSI_PERIOD, ScreenSettings
from ebbline.sources.schemas import ALERT_ARCHIVE
from ebbline.workspace import union_parts

# Maximum runs per pass over the feed: one for each non-sign bit of a 64-bit bitmask.
RUNS_PER_PASS = 63

_MAX_TIMESTAMP = "9999-12-31 23:59:59.999999"


def compute_run_alerts(
    feed: DataFrame, listings: DataFrame, runs: DataFrame, settings: ScreenSettings
) -> DataFrame:
    """Return the alerts for each row of `runs`, using only records fetched by its `started_at`.

    Each run's `run_date` overrides `settings.as_of`. The columns of `runs` are preserved.
    Regardless of the run log's size, the driver and any single plan hold only one batch of runs.
    """
    # Pass timestamps as strings to avoid time zone conversion.
    keyed_runs = runs.withColumn("start_text", F.col("started_at").cast("string"))
    pages = _paginate_distinct_values(keyed_runs, "run_date", "start_text")
    alerts = union_parts(
        _compute_point_in_time_alerts(feed, listings, run_keys, settings)
        for run_keys in pages
    )
    if alerts is None:
        empty_alerts = runs.sparkSession.createDataFrame([], ALERT_ARCHIVE)
        alerts = empty_alerts.withColumn("start_text", F.lit("")).drop("run_id")
    alerts = alerts.join(keyed_runs, ["run_date", "start_text"])
    return alerts.select(*runs.columns, "ticker", *screen.READING_COLUMNS)


def iter_run_batches(runs: DataFrame) -> Iterator[DataFrame]:
    """Yield `runs` in batches that take one pass each, so a long job can save its progress.

    An empty run log yields one empty batch.
    """
    page = None
    for page in _paginate_distinct_values(runs, "run_id"):
        yield runs.filter(F.col("run_id").between(page[0].run_id, page[-1].run_id))
    if page is None:
        yield runs


def _paginate_distinct_values(runs: DataFrame, *key: str) -> Iterator[list[Row]]:
    """Yield the distinct values of `key` in ascending order, in pages of `RUNS_PER_PASS`."""
    remaining = distinct_keys = runs.select(*key).distinct()
    while page := remaining.orderBy(*key).take(RUNS_PER_PASS + 1):
        yield page[:RUNS_PER_PASS]
        if len(page) <= RUNS_PER_PASS:
            return
        next_key = F.struct(*map(F.lit, page[-1])).cast(
            distinct_keys.schema.simpleString()
        )
        remaining = distinct_keys.filter(F.struct(*key) >= next_key)


def _compute_point_in_time_alerts(
    feed: DataFrame,
    listings: DataFrame,
    run_keys: Sequence[Row],
    settings: ScreenSettings,
) -> DataFrame:
    """Compute the alerts for a batch of (run date, start time) pairs in a single pass."""
    run_dates, start_times = zip(*sorted(run_keys, key=lambda run: run.start_text))
    versions = _get_visible_versions(feed, listings, run_dates, start_times, settings)
    is_liquid = screen.is_liquid(
        settings,
        F.try_element_at("bars", F.lit(-1))["close"],
        integer_mean(F.col("bars.volume")),
    )
    candidates = _get_oversold_lookbacks(versions, len(run_keys)).filter(is_liquid)
    readings = screen.with_latest_readings(candidates)
    return readings.filter(screen.is_alert(settings)).select(
        array_literal(run_dates, "date")[F.col("run")].alias("run_date"),
        array_literal(start_times, "string")[F.col("run")].alias("start_text"),
        "ticker",
        *screen.READING_COLUMNS,
    )


def _get_visible_versions(
    feed: DataFrame,
    listings: DataFrame,
    run_dates: Sequence[date],
    start_times: Sequence[str],
    settings: ScreenSettings,
) -> DataFrame:
    """Return the versions of eligible bars, with a `seen_by` bitmask of the runs that screen each.

    Runs are indexed by start time. Only the latest record fetched between two runs is ever visible,
    so each task shuffles at most one record per bar and run, however often the bar is polled.
    """
    first_day = min(run_dates) - timedelta(days=settings.lookback_days)
    last_day = max(run_dates)
    run_masks_by_day = [0] * ((last_day - first_day).days + 1)
    for run_index, run_date in enumerate(run_dates):
        for days_back in range(settings.lookback_days + 1):
            run_masks_by_day[(run_date - first_day).days - days_back] |= 1 << run_index
    lookback_mask = array_literal(run_masks_by_day, "bigint")[
        F.datediff("date", F.lit(first_day))
    ]

    # Set the bit of the first run that started at or after the fetch, and those of all later runs.
    when_clauses = (
        f"WHEN fetched_at <= TIMESTAMP_NTZ '{start_time}' THEN {-1 << run_index}L"
        for run_index, start_time in enumerate(start_times)
    )
    records = (
        get_valid_records(
            filter_feed_by_date(feed, first_day, last_day), screen.SCREEN_VALUE_COLUMNS
        )
        .filter(f"fetched_at <= TIMESTAMP_NTZ '{start_times[-1]}'")
        .withColumn("known_to", F.expr(f"CASE {' '.join(when_clauses)} END"))
    )
    versions = get_latest_per_key(records, [*BAR_KEY, "known_to"], FEED_PRECEDENCE)
    superseded_mask = F.lead("known_to", 1, 0).over(
        Window.partitionBy(*BAR_KEY).orderBy("fetched_at")
    )
    visibility_mask = lookback_mask.bitwiseAND(F.col("known_to")).bitwiseAND(
        F.bitwise_not(superseded_mask)
    )
    eligible = filter_eligible(versions, listings, settings)
    return eligible.repartition("ticker").withColumn("seen_by", visibility_mask)


def _get_oversold_lookbacks(versions: DataFrame, num_runs: int) -> DataFrame:
    """Return the `bars` per ticker and `run` whose latest RSI is oversold. Only these can alert.

    Exploding every bar for every run would multiply the work by the number of runs. Instead, each
    ticker is collected into one row, and its last few versions determine which runs can skip it.
    """

    def filter_visible(array_column: str, run_mask: Column | int) -> Column:
        return F.filter(
            array_column, lambda x: x["seen_by"].bitwiseAND(run_mask) == run_mask
        )

    def get_lookback_if_oversold(run_bit: Column) -> Column:
        rsi = last_rsi(filter_visible("ending", run_bit)["close"])
        return F.when(is_oversold(rsi), filter_visible("versions", run_bit))

    # If all runs share enough bars for an RSI, no run needs any earlier bar for its latest RSI.
    tail_start = F.try_element_at(
        filter_visible("versions", (1 << num_runs) - 1), F.lit(-RSI_PERIOD - 1)
    )
    tail_offset = (
        F.coalesce(F.array_position("versions", tail_start), F.lit(1)).cast("int") - 1
    )
    version_struct = F.struct("date", "seen_by", *screen.SCREEN_VALUE_COLUMNS)
    lookbacks = F.transform(
        array_literal([1 << i for i in range(num_runs)], "bigint"),
        get_lookback_if_oversold,
    )
    return (
        versions.groupBy("ticker")
        .agg(F.sort_array(F.collect_list(version_struct)).alias("versions"))
        .withColumn(
            "ending",
            F.slice("versions", tail_offset + 1, F.size("versions") - tail_offset),
        )
        .select("ticker", F.posexplode(lookbacks).alias("run", "bars"))
        .filter(F.col("bars").isNotNull())
    )


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return the most recently started run for each run date."""
    return get_latest_per_key(runs, ["run_date"], ["started_at", "run_id"])


def compute_alert_changes(alerts: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare the alerts of each run date in `runs` with those of the previous run date.

    `alerts` must contain one run per date. `change` is 'new', 'kept', 'flipped' or 'dropped', and
    `streak` counts the consecutive run dates on which the ticker has alerted.
    """
    run_dates = runs.agg(F.sort_array(F.collect_set("run_date")).alias("dates"))
    calendar = run_dates.select(
        "dates", F.posexplode("dates").alias("day", "run_date")
    ).select("day", "run_date", F.get("dates", F.col("day") + 1).alias("next_run_date"))
    series = Series(order="day")
    day = F.col("day")
    signal = F.col("action_signal")
    is_new = F.col("previous_signal").isNull()
    lag_lead_columns = {
        "previous_signal": F.when(
            series.previous(day) == day - 1, series.previous(signal)
        ),
        "continues": series.following(day).eqNullSafe(day + 1),
    }
    change = F.when(is_new, "new").when(signal == F.col("previous_signal"), "kept")
    active_row = {
        "run_date": F.col("run_date"),
        "action_signal": signal,
        "previous_signal": F.col("previous_signal"),
        "change": change.otherwise("flipped"),
        "streak": F.col("streak"),
    }
    dropped_row = {
        "run_date": F.when(~F.col("continues"), F.col("next_run_date")),
        "action_signal": None,
        "previous_signal": signal,
        "change": "dropped",
        "streak": 0,
    }
    streak = day - F.max(F.when(is_new, day)).over(series.running) + 1
    # The calendar has at most one row per day, so it is small enough to broadcast.
    return (
        alerts.join(F.broadcast(calendar), "run_date")
        .withColumns(lag_lead_columns)
        .withColumn("streak", streak.cast("bigint"))
        .select("ticker", F.inline(rows_literal([active_row, dropped_row])))
        .filter(F.col("run_date").isNotNull())
        .select(
            "run_date", "ticker", "action_signal", "previous_signal", "change", "streak"
        )
    )


def compute_restated_alerts(
    feed: DataFrame, listings: DataFrame, runs: DataFrame, settings: ScreenSettings
) -> DataFrame:
    """Compare each run's alerts with those recomputed from all records, including late arrivals.

    The `verdict` is 'confirmed', 'flipped', 'withdrawn' (only sent) or 'missed' (only restated).
    """
    max_timestamp = F.lit(_MAX_TIMESTAMP).cast("timestamp_ntz")
    restated_runs = runs.withColumns(
        {"started_at": max_timestamp, "was_sent": F.lit(False)}
    )
    combined_runs = runs.withColumn("was_sent", F.lit(True)).unionByName(restated_runs)
    signal = F.col("action_signal")
    sent = F.col("sent_signal")
    restated = F.col("restated_signal")
    verdict = (
        F.when(sent.isNull(), "missed")
        .when(restated.isNull(), "withdrawn")
        .when(sent == restated, "confirmed")
        .otherwise("flipped")
    )
    return (
        compute_run_alerts(feed, listings, combined_runs, settings)
        .groupBy("run_id", "run_date", "ticker")
        .agg(
            F.max(F.when(F.col("was_sent"), signal)).alias("sent_signal"),
            F.max(F.when(~F.col("was_sent"), signal)).alias("restated_signal"),
        )
        .withColumn("verdict", verdict)
    )
