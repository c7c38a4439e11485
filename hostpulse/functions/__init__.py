"""Column expressions: parsing, clock rendering, exact rounding and message codecs."""
