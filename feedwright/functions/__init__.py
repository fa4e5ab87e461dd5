"""Column expressions for dirty text. All are built-in functions and none raises in ANSI mode."""
