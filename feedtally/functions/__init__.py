"""Column expressions for posts. They use only built-in Spark functions, so evaluation stays in the JVM."""
