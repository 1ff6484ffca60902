"""The five layers of the lakehouse: raw, bronze, silver, gold and serving."""
