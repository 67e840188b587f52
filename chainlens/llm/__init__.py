"""Operators that prepare text for language-model training.

Each module holds one operator with its own general interface; ``queries``
applies them to the standard tables. Nothing outside this package uses it.
"""
