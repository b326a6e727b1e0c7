"""Sources and sinks: input tables, text formats, message topics and durable output tables."""
