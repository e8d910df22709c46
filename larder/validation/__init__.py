"""Independent KPI validation using spreadsheet-sized samples and reconciliation."""
