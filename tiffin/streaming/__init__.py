"""Structured Streaming jobs that update tables incrementally.

No job sets a watermark: a correction that arrives weeks late still affects the amounts owed, so late rows
cannot be dropped. State must therefore be retained indefinitely, and is stored in Parquet tables rather
than Spark's state store, where it would grow without bound on the executors.

Each job can be stopped at any point and resumes from its checkpoint without losing or duplicating rows.
"""
