"""Column expressions shared by the operators: parsing, standardizing, rules, masking, keys."""
