"""Column expressions for log values. They use only built-in Spark functions and never raise on invalid input."""
