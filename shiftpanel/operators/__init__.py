"""DataFrame -> DataFrame operators: landing, linkage, quality, cohorts, anomalies, profiles, effects."""
