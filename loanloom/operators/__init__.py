"""Generic DataFrame operators with no lending-specific logic.

They are designed for skewed data, where one key may account for a third of all rows. Raw rows are
only grouped by aggregations, which combine map-side before the shuffle, or by salted joins. Windows
are partitioned by a key only after its rows have been reduced to a count bounded by the calendar.
"""
