"""The gold layer: SQL views and tables that analysts query."""
