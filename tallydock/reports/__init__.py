"""Reports built from the loaded tables: totals, changes over time and comparable geography."""
