"""Operators for preparing language-model training data at scale.

Each module holds one operator that takes and returns DataFrames; ``jobs``
applies each of them to whole tables.  Python runs inside tasks only, on Arrow
batches; Spark partitions, shuffles and joins the work.
"""
