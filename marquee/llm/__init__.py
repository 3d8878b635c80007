"""Operators that turn a raw text crawl into language-model training data.

Each module holds one operator with its own interface; ``reports`` applies
them to whole tables. Text-heavy operators run as Arrow batches inside tasks
while Spark does the partitioning, the joins and the shuffles.
"""
