"""Table-level operators: cleaning, integrity, profiling and windows."""

from tillroll.operators.cleaning import (
    dedupe_by_key,
    distinct_rows,
    drop_null_keys,
    fill_constants,
    flag_missing,
    impute_median,
    lowercase_columns,
    split_duplicates,
)
from tillroll.operators.integrity import (
    OrphanError,
    Relationship,
    drop_orphans,
    mark_orphans,
    orphan_count,
    require_no_orphans,
)
from tillroll.operators.profiling import (
    duplicate_conflicts,
    duplicate_key_count,
    duplicate_row_count,
    null_counts,
    profile_table,
    quality_report,
)
from tillroll.operators.windows import rank_desc, trailing_days_sum, trailing_rows_sum

__all__ = [
    "OrphanError",
    "Relationship",
    "dedupe_by_key",
    "distinct_rows",
    "drop_null_keys",
    "drop_orphans",
    "duplicate_conflicts",
    "duplicate_key_count",
    "duplicate_row_count",
    "fill_constants",
    "flag_missing",
    "impute_median",
    "lowercase_columns",
    "mark_orphans",
    "null_counts",
    "orphan_count",
    "profile_table",
    "quality_report",
    "rank_desc",
    "require_no_orphans",
    "split_duplicates",
    "trailing_days_sum",
    "trailing_rows_sum",
]
