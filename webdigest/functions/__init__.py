"""Column functions: text, hashing, HTML, URLs, JSON, dates and lines."""
