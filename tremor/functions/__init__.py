"""Column expressions. Each works on whole tables and on streams alike."""
