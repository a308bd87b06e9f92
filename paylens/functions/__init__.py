"""Column expressions shared by the operators (all Spark SQL built-ins)."""
