"""Column expressions. Everything here compiles to Spark built-ins and runs in the JVM."""
