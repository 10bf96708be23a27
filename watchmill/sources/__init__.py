"""Data sources and sinks: table folders, the versioned store and XML files."""
