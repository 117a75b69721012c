"""DataFrame -> DataFrame operators of the report.

Operators take event DataFrames that are already restricted to the rows they
should see (valid rows, the days of interest, rows before a cut-off) and
return plans; they never collect data to the driver program.
"""
