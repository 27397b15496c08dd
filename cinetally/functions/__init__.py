"""Column expressions shared by the jobs. All but the HTML extractor run inside the JVM."""
