"""End-to-end jobs over a folder of tables, with brute-force SQL beside them."""
