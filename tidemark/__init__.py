"""tidemark: event-stream and change-data analytics as composable Spark DataFrame operators.

The package is a library of plain functions from DataFrames to DataFrames.
Spark does all planning and execution; nothing here parses SQL or schedules work.

Layout:
    sources    reading logs, change-data envelopes and tables; writing sinks
    functions  column expressions (JSON, time, geo, text helpers)
    operators  reusable relational, windowed, pattern, join and governance operators
    plans      the domain jobs (payments, brokerage, retail, factory, transit, inventory)
    streaming  Structured Streaming forms of the domain jobs
"""

from tidemark.session import build_session, checkpoint_root

__all__ = ["build_session", "checkpoint_root"]
