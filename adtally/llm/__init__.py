"""Operators that turn crawled pages and documents into training data. The rest of the library does not use them."""
