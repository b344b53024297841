"""Data sources and sinks: directories, tables, topics, databases and the model registry."""
