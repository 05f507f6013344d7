"""tavola: restaurant order and review analytics on Apache Spark.

Order messages arrive on a broker topic as JSON. The library keeps the raw
records in a bronze table, flattens them into one silver row per ordered item,
enriches the lines with customer, restaurant and menu dimensions, and builds
gold marts (revenue, demand by hour, customer patterns, review sentiment) plus
monitoring and data-quality reports. Every step is a DataFrame transform, so
the same code serves batch jobs and Structured Streaming queries.
"""

__version__ = "0.1.0"
