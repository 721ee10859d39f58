"""Column-level helpers (code text, years, rounding) built on Spark built-ins."""
