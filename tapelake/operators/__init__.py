"""DataFrame-to-DataFrame transformations.

Operators treat the symbol as a column and never loop over symbols. Data can be heavily skewed towards one symbol, so
no operator sends all of a symbol's raw rows to one task: they are pre-aggregated, or split into blocks whose partial
aggregates are then merged.
"""
