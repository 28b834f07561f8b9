"""Readers for tables, CSV descriptions, the series and survey feeds, and relational warehouses."""
