"""Column expressions built from Spark functions, independent of session settings."""
