"""Main text extraction from web pages using wrapper induction. See ``extraction`` for the entry point."""
