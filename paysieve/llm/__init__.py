"""Text corpus preprocessing for language-model training.

Every operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. Operators select only the
columns they need, so extra columns never collide with internal ones, and treat null text as empty. ``jobs`` runs the
operators on a folder of tables. Nothing else in the library depends on this subpackage.
"""
