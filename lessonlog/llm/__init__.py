"""Preparing text corpora for language-model training: deduplication, filtering, scoring, mixing.

``queries`` holds the ready-made jobs ``job(spark, base_dir)`` over the
``documents`` table; every other module holds one operator on DataFrames.
"""
