"""Table loading, delimited text scans, text sinks and staging."""
