"""Momentum screening, signal research and trading agents over daily prices, on PySpark."""

import sys

from pyspark import cloudpickle

from ebbline.settings import AgentSettings, DigestSettings, MacdSpans, ScreenSettings

__all__ = ["AgentSettings", "DigestSettings", "MacdSpans", "ScreenSettings"]

# Pickle the NumPy helpers by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
