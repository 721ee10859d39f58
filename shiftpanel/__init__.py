"""Staggered-adoption treatment panels from yearly registry files, on Spark.

The package lands yearly enrolment files and site directories, links every
enrolment row to its year's directory, applies the municipality-code
crosswalk, and derives the single-shift coverage panel, adoption cohorts,
the department roll-up, threshold sweeps, join audits, anomaly reports and
group-time effect estimates. All work is expressed as DataFrame plans.
"""

__version__ = "0.1.0"
