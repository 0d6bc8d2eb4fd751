"""Column expressions used by the jobs; all are Spark built-ins, evaluated in generated code."""
