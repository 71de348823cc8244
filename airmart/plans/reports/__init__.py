"""The 21 booking, passenger, network, fleet and operations reports.

Each report is a function from DataFrames to a typed DataFrame, with the
report's constants as parameters (defaults are the classic values), plus a
``run_*`` function that opens the tables in a source folder and runs it.
Beside each report sits an SQL statement over the raw tables that states the
same answer independently; the tests compare the two.
"""
