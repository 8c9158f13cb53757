"""Sources and sinks: CSV files on storage and CSV text held in table cells."""
