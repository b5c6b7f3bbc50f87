"""A layered (bronze / silver / gold) sales warehouse built on Spark DataFrames.

Raw CRM and ERP extracts land unchanged in bronze, are typed, standardised and
joined into silver customers, products and sales, and are published as a gold
star schema with flat and aggregated reports.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
