"""Result tables and record files."""
