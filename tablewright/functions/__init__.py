"""Column expressions that run in the JVM and work under ANSI mode and in any session time zone."""
