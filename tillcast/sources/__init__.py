"""I/O for input tables, CSV files, reports, keyed tables and working folders."""
