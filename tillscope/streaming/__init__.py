"""Incremental and streaming maintenance of the star's tables.

Raw tables are read as file streams with their declared schemas. Appending
jobs write through Spark's file sink, whose commit log makes every micro-batch
land exactly once across stops and restarts. Stateful jobs publish to a versioned
table: each micro-batch writes only the rows it brings, so a replayed batch
replaces its own rows instead of adding to the table.
"""
