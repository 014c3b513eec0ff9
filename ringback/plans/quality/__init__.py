"""Data quality checks on lines, numbers and files that detect data loss and misleading reports."""
