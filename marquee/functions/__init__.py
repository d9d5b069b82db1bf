"""Column-expression helpers; all run inside the JVM."""
