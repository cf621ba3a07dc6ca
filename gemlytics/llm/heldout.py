"""The fixed split between documents to learn from and documents to test on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FOLDS = 4
TEST_FOLD = 2


def held_out(doc_id: str = "doc_id") -> Column:
    """True for about a quarter of all ids: those whose CRC-32 falls in the test fold.  A null id is not held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS == TEST_FOLD, F.lit(False))
