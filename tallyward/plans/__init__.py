"""End-to-end jobs that combine sources, operators, the store and sinks."""
