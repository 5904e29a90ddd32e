"""lakecart: a Spark-native medallion pipeline for a JSON order feed.

API pages land in a date-partitioned bronze table whose schema grows as new
fields appear, carts are exploded into typed silver line items, and the line
items are published to a gold warehouse table.  Every load is recorded in a
history table, and a set of reports reads the layers and the history.

All work is expressed with DataFrame / Spark SQL operations; the session,
locations, table format and run dates are arguments, nothing runs on import.

Main entry points::

    from lakecart.plans.medallion import Lake, run_dates, backfill
    from lakecart.operators.lines import cart_lines
"""

__version__ = "0.1.0"
