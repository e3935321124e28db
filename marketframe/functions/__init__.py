"""Column expressions and column name utilities used by the operators."""
