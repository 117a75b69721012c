"""Operators that turn crawled text into language-model training data.

Each module holds one operator with a general DataFrame interface;
``queries`` applies them to whole tables.
"""
