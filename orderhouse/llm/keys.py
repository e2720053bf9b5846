"""Keys that tie what was found in a document to the document itself.

Ids can be missing or repeated in raw corpora, and row numbers change when a lost executor
recomputes a partition. These keys depend on nothing but the row: equal rows share a key, and
whatever is found for one of them holds for all.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_COLUMNS = ["_key_hash", "_key_check"]


def document_key(doc_id: str = "doc_id", text: str = "text") -> list[Column]:
    """96 bits over id and text as two columns, never null."""
    return [F.xxhash64(F.col(doc_id), F.col(text)).alias(KEY_COLUMNS[0]),
            F.hash(F.col(text), F.col(doc_id)).alias(KEY_COLUMNS[1])]
