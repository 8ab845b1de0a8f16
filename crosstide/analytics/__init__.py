"""Trading analytics built on the crossover signals.

The functions take one of three inputs: ``events`` (one row per crossover), ``intervals`` (events that have a
previous event, with ``days_between``) or ``flagged_bars`` (complete bars with their EMAs and crossover flags).
Inputs are daily unless stated otherwise, so the lookback bounds the row count of every per-symbol window partition.
"""
