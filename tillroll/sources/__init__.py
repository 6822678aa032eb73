"""Reading and writing: input tables, catalog scans, delimited text, sinks, workspaces and samples."""
