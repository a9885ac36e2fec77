"""DataFrame-in, DataFrame-out operators.

Key, date and value columns are parameters where that helps reuse; no operator reads the
clock (``as_of`` and ``run_ts`` are arguments) and none collects data rows to the driver.
"""
