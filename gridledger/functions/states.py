"""Job state names and their one-letter codes."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridledger.schemas import FINAL_JOB_STATES, STATE_CODES, TRACKED_STATES, UNKNOWN_STATE_CODE


def state_code(c) -> Column:
    """The one-letter code of a state name (case-sensitive); any other name gives ``?``."""
    c = F.col(c) if isinstance(c, str) else c
    mapping = F.create_map(*[F.lit(x) for x in chain.from_iterable(STATE_CODES.items())])
    return F.coalesce(F.try_element_at(mapping, c), F.lit(UNKNOWN_STATE_CODE))


def is_tracked(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.isin(TRACKED_STATES)


def is_final(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.isin(FINAL_JOB_STATES)
