"""Structured Streaming jobs that restart without losing or duplicating rows.

State that can be merged across tasks, such as aggregates, is kept in Spark's state store. Logic that
depends on per-symbol ordering instead runs as batch operators on each micro-batch, with its state
in a table, because a stateful operator would send every row of a hot symbol through a single task.
"""
