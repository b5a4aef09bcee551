"""Column builders: pure expressions that Spark compiles into generated code."""
