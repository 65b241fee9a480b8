"""Column expressions built from Spark built-ins: typing, date parsing, content keys, file names."""
