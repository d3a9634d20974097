"""Text corpus preparation for LLM training: filtering, scanning, deduplication, search, sharding and packing.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. They read no other columns unless
configured to, so extra columns may have any name. Null text is treated as empty, and empty input produces empty output.
Texts of any length are loaded in full, so a task's memory usage scales with its longest text. Each operator documents
how it handles null ids, ties and duplicate rows. The rest of the library does not depend on this subpackage.
"""
