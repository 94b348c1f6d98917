"""Text preprocessing for language models: filtering, deduplication, scoring, encoding and packing.

Operators take DataFrames with an integer ``doc_id`` column and a ``text`` column. Null text is
treated as empty. Other columns are never read, regardless of name, unless an operator documents it.
"""
