"""Sources and sinks: the archive folder, the bus stream, the catalog tables and the alert sink."""
