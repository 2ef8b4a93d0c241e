"""Schemas for every table and file that the library reads."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_DATE = DateType()
_DOUBLE = DoubleType()
_BIGINT = LongType()
_UTC_TIMESTAMP = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# All daily records delivered by the vendor, including resends and corrections.
PRICE_FEED = _build_schema(
    record_id=_BIGINT,
    ticker=_TEXT,
    date_text=_TEXT,
    high=_DOUBLE,
    low=_DOUBLE,
    close=_DOUBLE,
    volume=_BIGINT,
    fetched_at=_UTC_TIMESTAMP,
)

# Unparsed vendor responses, one per request.
PRICE_PAYLOADS = _build_schema(
    payload_id=_BIGINT, ticker=_TEXT, fetched_at=_UTC_TIMESTAMP, body=_TEXT
)

# One record in a response. Fields are read as strings to distinguish invalid from missing values.
PAYLOAD_RECORD = _build_schema(
    date=_TEXT, high=_TEXT, low=_TEXT, close=_TEXT, volume=_TEXT
)
SPLIT_RECORD = _build_schema(
    **dict.fromkeys([*PAYLOAD_RECORD.names, "splitFactor"], _TEXT)
)

# The company listing sheet. Prices are requested by `symbol`; details are looked up by `ticker`.
LISTINGS = _build_schema(
    listing_id=_BIGINT, symbol=_TEXT, ticker=_TEXT, company_name=_TEXT, industry=_TEXT
)

# Downloaded price histories, one whole CSV file per row.
RESEARCH_FILES = _build_schema(file_name=_TEXT, body=_TEXT)

# The log of daily runs.
SCREEN_RUNS = _build_schema(run_id=_BIGINT, run_date=_DATE, started_at=_UTC_TIMESTAMP)

# Stored bar versions, including their three partition columns.
BAR_VERSIONS = _build_schema(
    ticker=_TEXT,
    date=_DATE,
    **dict.fromkeys(["high", "low", "close"], _DOUBLE),
    volume=_BIGINT,
    fetched_at=_UTC_TIMESTAMP,
    record_id=_BIGINT,
    payload_id=_BIGINT,
    record_no=IntegerType(),
    outcome=_TEXT,
    batch=_BIGINT,
    last_year=IntegerType(),
    bucket=_TEXT,
)

# Bars with their indicators and labels: the output of the screen and input to the chart report.
SIGNAL_HISTORY = _build_schema(
    ticker=_TEXT,
    date=_DATE,
    close=_DOUBLE,
    volume=_BIGINT,
    macd=_DOUBLE,
    signal_line=_DOUBLE,
    macd_hist=_DOUBLE,
    hist_delta=_DOUBLE,
    rsi=_DOUBLE,
    hist_min_flag=_TEXT,
    action_signal=_TEXT,
    mean_volume=_BIGINT,
)

# Alerts from previous runs.
ALERT_ARCHIVE = _build_schema(
    run_id=_BIGINT,
    run_date=_DATE,
    ticker=_TEXT,
    date=_DATE,
    close=_DOUBLE,
    rsi=_DOUBLE,
    macd_hist=_DOUBLE,
    mean_volume=_BIGINT,
    action_signal=_TEXT,
)

# Q-tables of the trained agents: eight rows per ticker.
Q_TABLES = _build_schema(
    ticker=_TEXT,
    state=_TEXT,
    visits=_BIGINT,
    epsilon=_DOUBLE,
    q_buy=_DOUBLE,
    q_sell=_DOUBLE,
    q_hold=_DOUBLE,
)

# The published chart data: one row per ticker, bar frequency and period.
CHARTS = _build_schema(
    ticker=_TEXT,
    frequency=_TEXT,
    period_start=_DATE,
    close=_DOUBLE,
    volume=_BIGINT,
    **dict.fromkeys(["macd", "signal_line", "macd_hist", "rsi", "ch_osc"], _DOUBLE),
    action_signal=_TEXT,
    is_alert=BooleanType(),
)
