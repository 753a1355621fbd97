"""Column expressions. All run inside the JVM and keep whole-stage codegen."""
