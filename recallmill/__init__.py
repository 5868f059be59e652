"""Turn paginated product-recall records into clean tables, audits and dashboard data on Spark."""
