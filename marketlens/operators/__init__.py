"""Generic DataFrame operators the data products are built from."""
