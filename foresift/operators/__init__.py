"""Generic DataFrame transformations that do not depend on any specific table.

All operators assume that keys may be heavily skewed. Window functions are used only on groups whose size is bounded by
the calendar or a parameter; unbounded groups use ``ordered`` (order-dependent operations) and ``skew`` (joins).
"""
