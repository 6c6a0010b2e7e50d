"""PII detection and redaction using only built-in Spark functions.

`candidates` finds possibly overlapping spans and extracts format and context features. `boosting`
trains trees on those features and compiles them to SQL. `detector` calibrates the trees and selects
spans to redact. `examples` generates synthetic training data for users without labelled text.
"""
