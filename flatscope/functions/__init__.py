"""Column expressions and executor-side helpers shared by the operators."""
