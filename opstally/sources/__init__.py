"""Table sources and sinks: Parquet tables, contract CSV reads, typed loads,
folder and workbook ingest, and report writers."""
