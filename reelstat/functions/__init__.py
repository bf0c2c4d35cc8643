"""Column expressions shared by the reports and the feed loader."""
