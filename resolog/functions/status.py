"""Status normalisation: the text before the first ``/``, lower-cased.

``302/Found`` gives ``302``, ``OK/Cached`` gives ``ok``, a lone ``/`` gives the
empty string and a status without ``/`` is kept whole, lower-cased.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_status(status: Column) -> Column:
    return F.lower(F.substring_index(status, "/", 1))
