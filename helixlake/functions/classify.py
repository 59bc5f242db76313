"""Read classes. A null input falls through to the last class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GC_LOW_BELOW = 40.0
GC_MEDIUM_BELOW = 60.0
SHORT_BELOW = 50


def gc_category(gc: Column, low: float = GC_LOW_BELOW, high: float = GC_MEDIUM_BELOW) -> Column:
    """'LOW' below ``low``, 'MEDIUM' below ``high``, else 'HIGH' (null included)."""
    return F.when(gc < low, "LOW").when(gc < high, "MEDIUM").otherwise("HIGH")


def quality_band(length: Column, cutoff: int = SHORT_BELOW) -> Column:
    """'SHORT' when the read is shorter than ``cutoff``, else 'LONG' (null included).

    Despite its name the band classifies read length.
    """
    return F.when(length < cutoff, "SHORT").otherwise("LONG")
