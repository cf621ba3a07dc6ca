"""Column expressions shared by the analyses.  All are native Spark
expressions, so they stay inside whole-stage code generation."""
