"""Column expressions: date parsing, keys and money measures."""
