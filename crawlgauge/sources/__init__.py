"""Data sources and sinks: tables, compressed archives, stored results and checkpoints."""
