"""Sources and sinks: input tables, API replies, versioned tables, JDBC."""
