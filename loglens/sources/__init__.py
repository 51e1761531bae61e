"""Input and output: text line sources and TAB report sinks (``files``), Parquet tables, checkpoint
and scratch folders (``tables``)."""
