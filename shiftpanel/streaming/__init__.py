"""Structured Streaming jobs over delivered enrolment files."""
