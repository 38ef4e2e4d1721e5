"""Point-in-time features: per-key aggregates over windows that end before the prediction point, to avoid leakage.

``history`` maps events to windows. ``moments``, ``medians`` and ``categories`` aggregate them, and ``discovery``
applies all three to declared tables.

Time is bucketed into slots of one rounding step. Events are pre-aggregated per key and slot before the join to the
prediction points, and features are computed once per distinct key and cutoff. The cost of a hot key therefore scales
with the length of the time range, not with its number of events times its number of prediction points.
"""
