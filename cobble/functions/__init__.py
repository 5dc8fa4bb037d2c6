"""Column expressions shared by the jobs. All are built-in Spark functions, so
they stay inside whole-stage code generation."""
