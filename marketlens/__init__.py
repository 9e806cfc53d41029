"""marketlens: marketplace analytics on Spark.

Turns a multi-shop marketplace's daily extracts (orders, lines, refunds,
shipments, items), its tracking log and its database change log into
versioned history tables, wide facts, daily summaries, shop and platform
reports, date-range dashboards and live boards.  Every job is a DataFrame
plan that Catalyst optimises; Python runs in tasks only for the
first-paid-order flags, whose rule is sequential per buyer.
"""

__all__ = ["session"]
