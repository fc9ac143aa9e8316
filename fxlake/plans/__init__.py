"""Jobs that read inputs, build layers, write tables and run reports."""
