"""Larder: a medallion (bronze, silver, gold) warehouse and analytics for grocery orders."""
