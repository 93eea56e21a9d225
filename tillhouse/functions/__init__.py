"""Column expressions. They start no jobs and do not depend on ANSI mode or the session time zone."""
