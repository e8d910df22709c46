"""Warehouse layers: bronze (raw), silver (cleaned) and gold (star schema and KPIs)."""
