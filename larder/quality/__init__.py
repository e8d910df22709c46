"""Data quality checks on rows dropped or retained by cleaning, and repairs for the issues found."""
