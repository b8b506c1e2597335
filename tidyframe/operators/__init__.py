"""DataFrame-to-DataFrame operators.

Each operator takes column names as arguments, returns a lazy DataFrame and
leaves physical choices (broadcast or shuffle join, partial aggregation,
rank-limit pushdown) to Catalyst and adaptive execution.
"""
