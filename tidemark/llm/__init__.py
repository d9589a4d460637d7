"""Operators for preparing text corpora: deduplication, scoring, tokenising, mixing and sharding.

Each module holds one operator that takes and returns DataFrames; ``queries`` applies
them with production settings to a folder of standard tables.
"""
