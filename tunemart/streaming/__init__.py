"""Incrementally update tables as new track and link files arrive.

Each job processes the files that have arrived since its last run and returns its output table.
Schedule it as often as data freshness requires. Late data is never dropped, and results are
independent of row order and batching.
"""
