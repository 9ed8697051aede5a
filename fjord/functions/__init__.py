"""Column expressions built only from Spark's built-in functions, so they stay in
whole-stage code generation and push no rows through Python."""
