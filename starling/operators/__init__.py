"""Reusable DataFrame operators: keep-first, surrogate keys, lookups, checks, top-k."""

from starling.operators.dedup import keep_first
from starling.operators.keys import with_surrogate_key
from starling.operators.lookup import catalogue_lookup
from starling.operators.lineage import cut_lineage, scratch_dir

__all__ = [
    "keep_first",
    "with_surrogate_key",
    "catalogue_lookup",
    "cut_lineage",
    "scratch_dir",
]
