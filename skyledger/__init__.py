"""Collect, clean, store and analyse weather observations with PySpark."""

from skyledger.operators.cleaning import clean_readings
from skyledger.operators.flatten import flatten_observations
from skyledger.operators.quality import quality_gate
from skyledger.operators.summary import daily_summary
from skyledger.session import build_session, configure

__all__ = [
    "build_session",
    "clean_readings",
    "configure",
    "daily_summary",
    "flatten_observations",
    "quality_gate",
]
