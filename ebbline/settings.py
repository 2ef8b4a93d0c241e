"""Settings and default values for the screen, digest and agents."""

from dataclasses import dataclass
from datetime import date, timedelta

RSI_PERIOD = 14
OVERSOLD_RSI = 30


@dataclass(frozen=True)
class MacdSpans:
    """Spans, in bars, of the three exponential moving averages used by MACD."""

    fast: int = 12
    slow: int = 26
    signal: int = 9


@dataclass(frozen=True)
class ScreenSettings:
    """Lookback window and alert criteria for a screen run."""

    as_of: date
    lookback_days: int = 365
    max_rsi: float = 35
    min_close: float = 10
    min_volume: int = 500_000
    excluded_industry: str = "Mining"

    def __post_init__(self) -> None:
        if self.lookback_days < 0:
            raise ValueError(
                f"lookback_days must not be negative, got {self.lookback_days}"
            )

    @property
    def first_day(self) -> date:
        """Start date of the lookback window, which includes both this date and `as_of`."""
        return self.as_of - timedelta(days=self.lookback_days)

    @property
    def lookback(self) -> tuple[date, date]:
        """Inclusive start and end dates of the lookback window."""
        return self.first_day, self.as_of


@dataclass(frozen=True)
class DigestSettings:
    """Digest subject prefix and the weekdays (Monday is 0) on which no digest is sent."""

    subject_prefix: str = "Momentum Alert, "
    skip_weekdays: tuple[int, ...] = ()

    def __post_init__(self) -> None:
        if not set(self.skip_weekdays) <= set(range(7)):
            raise ValueError(f"weekdays run from 0 to 6, got {self.skip_weekdays}")


@dataclass(frozen=True)
class AgentSettings:
    """Q-learning hyperparameters. `horizon` is the last step of a series used for training."""

    seed: int = 42
    learning_rate: float = 0.8
    discount: float = 0.5
    initial_epsilon: float = 0.9
    epsilon_decay: float = 0.975
    horizon: int = 1255

    def __post_init__(self) -> None:
        for name in ("learning_rate", "initial_epsilon", "epsilon_decay"):
            if not 0 <= getattr(self, name) <= 1:
                raise ValueError(
                    f"{name} must lie between 0 and 1, got {getattr(self, name)}"
                )
        if not 0 <= self.discount < 1:
            raise ValueError(
                f"discount must be at least 0 and under 1, got {self.discount}"
            )
