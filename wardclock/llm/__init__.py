"""Jobs that turn a raw text corpus into training data for language models.

A corpus is a table with an integer ``doc_id`` and a string ``text``. Each module defines its job first, which reads the
tables in a corpus folder, followed by the DataFrame transformations that the job uses. Nothing else in
wardclock depends on this subpackage.
"""
