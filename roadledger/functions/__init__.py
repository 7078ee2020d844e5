"""Column expressions that never raise on malformed input, with or without ANSI mode."""
