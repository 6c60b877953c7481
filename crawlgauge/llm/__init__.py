"""Operators that turn a text corpus into training data for language models.

Documents are rows with ``doc_id`` and ``text`` columns. Each module implements all or part of one
operator; ``jobs`` applies them to a directory of tables. Nothing else in the library imports this
package.
"""
