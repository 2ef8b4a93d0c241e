"""File names, subject lines and HTML escaping for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ebbline.settings import DigestSettings

# Escape the ampersand first to avoid double escaping. Carriage returns are escaped because HTML
# parsers normalize them to line feeds.
_HTML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "\r": "&#13;"}


def format_date(date_col: Column) -> Column:
    """Format a date as YYYY-MM-DD."""
    return date_col.cast("string")


def report_filename(ticker: Column, run_date: Column) -> Column:
    """Return the file name of a ticker's chart report."""
    return F.concat(ticker, F.lit("_"), format_date(run_date), F.lit(".pdf"))


def subject_line(run_date: Column, settings: DigestSettings) -> Column:
    """Return the subject line of the digest for `run_date`."""
    return F.concat(F.lit(settings.subject_prefix), format_date(run_date))


def is_digest_due(run_date: Column, settings: DigestSettings) -> Column:
    """Return whether a digest should be sent for `run_date`, based on its weekday."""
    return ~F.weekday(run_date).isin(list(settings.skip_weekdays))


def escape_html(text: Column) -> Column:
    """Escape `text` so that it round-trips through an HTML parser."""
    for character, entity in _HTML_ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text
