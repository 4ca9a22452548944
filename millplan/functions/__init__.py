"""Column expressions for the quantities, timestamps and raw cell text in the exports.

Building an expression requires JVM calls for each subexpression. Expressions are immutable, so
the library caches large or frequently used ones.
"""
