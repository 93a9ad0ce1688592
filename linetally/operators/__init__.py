"""DataFrame operators: counting, merging, ordering, tokenizing, sketches, sessions."""

from linetally.operators.aggregate import (
    count_by_key,
    distinct_keys,
    merge_counts,
    number_by_key,
    sort_by_key,
    top_k,
)
from linetally.operators.lines import (
    filter_has_first_field,
    physical_lines,
    tokenize,
    union_inputs,
)
from linetally.operators.sessions import sessionize
from linetally.operators.sketches import (
    approx_distinct,
    hash_sample,
    heavy_hitters,
)

__all__ = [
    "approx_distinct",
    "count_by_key",
    "distinct_keys",
    "filter_has_first_field",
    "hash_sample",
    "heavy_hitters",
    "merge_counts",
    "number_by_key",
    "physical_lines",
    "sessionize",
    "sort_by_key",
    "tokenize",
    "top_k",
    "union_inputs",
]
