"""orderlens: sales-order analytics on Apache Spark.

Reads order feeds landed from CSV, JSON and Avro deliveries, aligns them to one
schema, flattens the JSON order lines embedded in each order, and answers
revenue, market-share, product and growth questions with DataFrame operators.
"""

__all__ = ["session"]
