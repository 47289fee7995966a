"""DataFrame operators: each takes DataFrames and returns a lazy DataFrame."""

from keyfold.operators.aggregates import (
    count_by_key,
    count_distinct_by_key,
    first_per_key,
    list_by_key,
    set_by_key,
    sum_by_key,
)
from keyfold.operators.joins import (
    cogroup,
    inner_join,
    left_join,
    lookup_join,
    one_per_key,
)
from keyfold.operators.ranking import (
    bottom_n_totals,
    keep_top_values,
    sort_by_key,
    take_n,
    top_n_distinct,
    top_n_per_group,
    top_n_rows,
    top_n_totals,
    top_n_totals_distinct,
    top_n_totals_with_ties,
    top_n_with_ties,
    top_values,
    totals,
)
from keyfold.operators.relational import (
    distinct_rows,
    fill_missing,
    filter_equal,
    filter_equal_ignore_case,
    project,
    tag_source,
    union_all,
    unnest,
)
from keyfold.operators.reports import (
    locate_buyers,
    product_buyer_counts,
    product_known_location_counts,
    product_location_counts,
    product_location_quantities,
    product_location_sets,
    product_location_summary,
    top_products_per_location,
)
from keyfold.operators.series import (
    latest_per_key,
    newest_per_time,
    secondary_sort,
    secondary_sort_rows,
)

__all__ = [
    "bottom_n_totals",
    "cogroup",
    "count_by_key",
    "count_distinct_by_key",
    "distinct_rows",
    "fill_missing",
    "filter_equal",
    "filter_equal_ignore_case",
    "first_per_key",
    "inner_join",
    "keep_top_values",
    "latest_per_key",
    "left_join",
    "list_by_key",
    "locate_buyers",
    "lookup_join",
    "newest_per_time",
    "one_per_key",
    "product_buyer_counts",
    "product_known_location_counts",
    "product_location_counts",
    "product_location_quantities",
    "product_location_sets",
    "product_location_summary",
    "project",
    "secondary_sort",
    "secondary_sort_rows",
    "set_by_key",
    "sort_by_key",
    "sum_by_key",
    "tag_source",
    "take_n",
    "top_n_distinct",
    "top_n_per_group",
    "top_n_rows",
    "top_n_totals",
    "top_n_totals_distinct",
    "top_n_totals_with_ties",
    "top_n_with_ties",
    "top_products_per_location",
    "top_values",
    "totals",
    "union_all",
    "unnest",
]
