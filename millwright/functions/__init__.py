"""Column expressions. All use only built-in Spark functions and support whole-stage code generation."""
