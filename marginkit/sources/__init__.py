"""Inputs and outputs: declared table schemas, ingestion jobs, workbook-row scans and sinks."""
