"""Column-level rules shared by the operators: text cleaning, patterns, time parsing and
category buckets. Every function returns a Spark ``Column`` built from built-in functions, so
it stays inside whole-stage code generation."""
