"""Column expressions shared by the analyses; all evaluate inside the JVM."""
