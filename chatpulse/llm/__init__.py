"""Building training corpora for language models: filtering, deduplication, mixing, packing.

Each module holds one operator with a general interface on DataFrames and, at
its end, the job that applies it to the stored tables of a folder.
"""
