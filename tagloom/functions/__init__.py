"""Column expressions that are safe under ANSI mode: malformed text returns null or false."""
