"""Column expressions built only from Spark built-ins, safe under ANSI mode and in any session time zone."""
