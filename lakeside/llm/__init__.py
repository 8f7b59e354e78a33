"""Preparing text corpora for training language models: mixing, searching, de-duplicating,
filtering, scoring, packing and sharding documents at cluster scale.

Each module holds one operator on DataFrames; ``jobs`` applies them to the tables of a lake.
"""
