"""Table-level building blocks: events, sessions, attribution and reports."""
