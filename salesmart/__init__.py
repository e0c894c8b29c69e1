"""salesmart: a retail sales and customer-retention warehouse on Spark.

Raw extracts (order lines, customer activity, market research, prices)
land in staging tables; a star schema (calendar, city, customer and item
dimensions around a de-duplicated sales fact) is merged from them batch
by batch; a retention report counts new, returning and refunded
customers per period.  Every step is a DataFrame plan, so Catalyst
chooses the physical strategy and the same code runs on one machine or
a cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
