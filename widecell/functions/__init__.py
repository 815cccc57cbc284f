"""Column expressions and small key arithmetic shared by the operators."""
