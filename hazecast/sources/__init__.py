"""File I/O for input tables, API responses, exports, keyed tables and the model registry."""
