"""vitrine: a Spark-native retail sales and inventory warehouse.

Raw API payloads land as bronze snapshots, are shaped into a silver star schema
(customers, stores, products, calendar, sales, stock, transfers), loaded into a
warehouse by checked newer-wins upserts, and queried through analytic views.
Every step is a DataFrame plan that Catalyst optimises; nothing passes whole
through the Spark driver.
"""

__version__ = "0.1.0"
