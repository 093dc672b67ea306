"""Operators that prepare text for training language models.

Every operator takes and returns DataFrames. ``queries`` applies each one to whole tables.
"""
