"""cohortframe: population denominators, encounter cohorts, address and area
assignment and rate reports as PySpark DataFrame jobs."""

__version__ = "0.1.0"
