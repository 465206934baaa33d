"""Column expressions for edge-list lines, routes, times and sketches; all run in the JVM."""
