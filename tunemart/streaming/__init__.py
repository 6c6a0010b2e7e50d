"""Structured Streaming jobs that keep warehouse tables up to date.

Events can arrive weeks late and must not be dropped, so there are no watermarks. State that grows
with users, songs or hours is kept in Spark's RocksDB state store. State that would grow with event
volume is kept in the stored tables, where a micro-batch reads only the date partitions it can
affect. For tables that grow with users or sessions, a micro-batch writes only the changed rows.
"""
