"""Sources and sinks: landed bundles, the warehouse with its load log, writers."""
