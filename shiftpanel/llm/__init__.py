"""Text-corpus operators: scoring, near copies, repeats, redaction, formatting and mixing."""
