"""A music service's star-schema warehouse on Apache Spark.

Raw JSON event logs and catalogue files are loaded into two staging tables, and from there into
one fact table and four dimensions. Audits, reports, streams and models build on those tables.
"""
