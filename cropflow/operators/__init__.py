"""Reusable, column-parameterised DataFrame operators.

All are lazy ``DataFrame -> DataFrame`` functions unless stated; the few that
run a Spark job up front (mean imputation, size-checked broadcasts, the
iterative clipping loop, cluster centres, capped series) say so in their docstrings.
"""

from cropflow.operators.clipping import sigma_clip
from cropflow.operators.clusters import nearest_centre, settled_centres
from cropflow.operators.columns import (
    MissingColumnsError,
    derive_if_present,
    drop_incomplete,
    missing_columns,
    require_columns,
    select_present,
    to_numeric,
)
from cropflow.operators.features import (
    convert_unit,
    flag_sum,
    flags_to_int,
    group_mean,
    interaction_index,
    one_hot,
    pairwise_ratios,
    partition_deviation,
    partition_mean,
    round_rename,
    row_mean,
)
from cropflow.operators.imputation import impute_mean
from cropflow.operators.profiling import column_means, null_counts, numeric_columns, numeric_means, table_profile
from cropflow.operators.quantiles import approx_quantiles, exact_quantiles
from cropflow.operators.ranking import top_n_per_group
from cropflow.operators.regression import Moments, linear_prediction, ols_fit, ols_statistics
from cropflow.operators.segments import level_segments
from cropflow.operators.series import capped_rows, complete_pairs, hashed_sample, ordered_series, uniform_draw, value_extent

__all__ = [
    "MissingColumnsError",
    "Moments",
    "approx_quantiles",
    "capped_rows",
    "column_means",
    "complete_pairs",
    "convert_unit",
    "derive_if_present",
    "drop_incomplete",
    "exact_quantiles",
    "flag_sum",
    "flags_to_int",
    "group_mean",
    "hashed_sample",
    "impute_mean",
    "interaction_index",
    "level_segments",
    "linear_prediction",
    "missing_columns",
    "nearest_centre",
    "null_counts",
    "numeric_columns",
    "numeric_means",
    "ols_fit",
    "ols_statistics",
    "one_hot",
    "ordered_series",
    "pairwise_ratios",
    "partition_deviation",
    "partition_mean",
    "require_columns",
    "round_rename",
    "row_mean",
    "select_present",
    "settled_centres",
    "sigma_clip",
    "table_profile",
    "to_numeric",
    "top_n_per_group",
    "uniform_draw",
    "value_extent",
]
