"""Column expressions: cell splitting, parsing, path rules, time and solar geometry."""
