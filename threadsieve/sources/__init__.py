"""Reading source tables and writing index outputs."""
