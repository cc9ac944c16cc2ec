"""Row-level column expressions for numbers, text, labs, karyotypes and vectors."""
