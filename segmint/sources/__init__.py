"""Sources and sinks: the input tables, delimited text and the dated datasets of a run."""

from segmint.sources.tables import INPUT_TABLES, Tables, input_state, read_table, table_path

__all__ = ["INPUT_TABLES", "Tables", "input_state", "read_table", "table_path"]
