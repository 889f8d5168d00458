"""Output sinks: document collections, plain tables, and tables with atomic updates."""
