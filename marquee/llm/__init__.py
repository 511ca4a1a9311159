"""Operators that prepare text for training language models: filtering, de-duplication,
formatting, tokenising, scoring, sharding and packing. Each module holds one operator,
which takes a DataFrame and returns a DataFrame, and the job that applies it to the
tables of a source folder."""
