"""Sales-profitability warehouse on Spark.

Reads fixed-width profitability report exports, sets malformed lines aside,
loads invoice lines into a checked star schema (customers, items, dates and a
sales fact) and serves period-to-date, lapsed-customer, product drop-off and
profitability reports, all as DataFrame plans over Parquet.
"""

__version__ = "0.1.0"
