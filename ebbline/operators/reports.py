"""Chart data and digests for the daily reports. This module does not render charts or send email."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.functions import labels
from ebbline.functions.grids import rows_literal
from ebbline.functions.signals import signal_counts
from ebbline.operators.series import BY_TICKER
from ebbline.settings import DigestSettings
from ebbline.workspace import materialize

# Chart report pages, in order, mapped to the history columns that each one plots.
PANELS = {"rsi": ("close", "rsi"), "macd": ("close", "macd", "signal_line")}
BARS_PER_TICK = 20
# Spark stores a row in a single array of under 2 GiB, part of which is overhead.
MAX_DIGEST_BYTES = 1_700_000_000

# Digest table headings, in order, mapped to their alert columns.
DIGEST_COLUMNS = {
    "Ticker": "ticker",
    "Company Name": "company_name",
    "Industry": "industry",
    "Date": "date",
    "Close": "close",
    "RSI": "rsi",
    "MACD": "macd_hist",
    "Daily Mean Volume": "mean_volume",
    "Action": "action_signal",
}


def build_chart_series(history: DataFrame, run_date: date) -> DataFrame:
    """Unpivot each ticker's chart data to long format, flagging the bars used as axis ticks."""
    points = rows_literal(
        {"page": page, "panel": panel, "series": name, "value": F.col(name)}
        for page, (panel, names) in enumerate(PANELS.items(), start=1)
        for name in names
    )
    return history.withColumn(
        "is_tick", BY_TICKER.ordinal() % BARS_PER_TICK == 0
    ).select(
        "ticker",
        "date",
        F.inline(points),
        "is_tick",
        labels.report_filename(F.col("ticker"), F.lit(run_date)).alias("report_name"),
    )


def _format_html_row(alerts: DataFrame) -> Column:
    dtypes = dict(alerts.dtypes)

    def format_cell(name: str) -> Column:
        value = F.col(name)
        text = (
            F.format_string("%.4f", value)
            if dtypes[name] == "double"
            else value.cast("string")
        )
        return F.when(value.isNull(), "").otherwise(labels.escape_html(text))

    template = f"<tr>{'<td>%s</td>' * len(DIGEST_COLUMNS)}</tr>\n"
    return F.format_string(template, *map(format_cell, DIGEST_COLUMNS.values()))


def digest(alerts: DataFrame, run_date: date, settings: DigestSettings) -> DataFrame:
    """Build the daily digest message, with an HTML table of alerts and their report filenames.

    Always returns exactly one row, even without alerts. Raises `ValueError` before aggregating the
    alerts into that row if they would exceed `MAX_DIGEST_BYTES`.
    """
    run_date_col = F.lit(run_date)
    rows = alerts.select(
        F.struct("alert_no", _format_html_row(alerts).alias("html")).alias("row"),
        labels.report_filename(F.col("ticker"), run_date_col).alias("report_name"),
    )
    (total_bytes,) = rows.agg(
        F.sum(F.octet_length("row.html") + F.octet_length("report_name"))
    ).first()
    if total_bytes and total_bytes > MAX_DIGEST_BYTES:
        raise ValueError(
            f"the alerts of {run_date} take {total_bytes} bytes, too many for one message"
        )
    headings = "".join(f"<th>{heading}</th>" for heading in DIGEST_COLUMNS)
    template = f"<table>\n<thead>\n<tr>{headings}</tr>\n</thead>\n<tbody>\n%s</tbody>\n</table>"
    return rows.agg(
        F.collect_list("row").alias("rows"),
        F.collect_set("report_name").alias("reports"),
    ).select(
        run_date_col.alias("run_date"),
        labels.subject_line(run_date_col, settings).alias("subject"),
        F.size("rows").cast("bigint").alias("alert_count"),
        F.sort_array("reports").alias("report_names"),
        labels.is_digest_due(run_date_col, settings).alias("is_due"),
        F.format_string(template, F.array_join(F.sort_array("rows")["html"], "")).alias(
            "html"
        ),
    )


def build_digest_schedule(
    alerts: DataFrame, runs: DataFrame, settings: DigestSettings
) -> DataFrame:
    """Return one row per run with whether its digest is due, its subject and its report filenames.

    A run's filenames must fit in one row, so exceeding `MAX_DIGEST_BYTES` raises `ValueError`.
    """
    run_date = F.col("run_date")
    report_name = labels.report_filename(F.col("ticker"), run_date).alias("report_name")
    alerts = materialize(alerts.select("run_id", "action_signal", report_name))
    # Each array element adds up to 16 bytes of overhead for its offset and padding.
    run_sizes = alerts.groupBy("run_id").agg(
        F.sum(F.octet_length("report_name") + 16).alias("size")
    )
    if oversized_run := run_sizes.filter(F.col("size") > MAX_DIGEST_BYTES).first():
        raise ValueError(
            f"run {oversized_run.run_id} has {oversized_run.size} bytes, too many for one message"
        )
    report_names = F.sort_array(F.collect_list("report_name"))
    run_summaries = alerts.groupBy("run_id").agg(
        *signal_counts(F.col("action_signal")), report_names.alias("report_names")
    )
    return runs.join(run_summaries, "run_id", "left").select(
        "run_date",
        "run_id",
        F.weekday(run_date).alias("weekday"),
        labels.is_digest_due(run_date, settings).alias("is_due"),
        labels.subject_line(run_date, settings).alias("subject"),
        F.coalesce("buys", F.lit(0)).alias("buys"),
        F.coalesce("sells", F.lit(0)).alias("sells"),
        F.coalesce("report_names", F.array()).alias("report_names"),
    )
