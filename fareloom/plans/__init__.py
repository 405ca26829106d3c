"""End-to-end jobs that chain operators and models and write tables and reports to given paths."""
