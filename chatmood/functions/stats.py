"""Statistical aggregates. Two-column aggregates ignore rows where either value is null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    covar_pop,
    get,
    isnan,
    lit,
    signum,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
)

# Critical z-value for a two-sided 95% confidence interval.
Z_95 = 1.96

# The 97.5th percentile of Student's t for 1 to 10 degrees of freedom. Larger values use a series expansion
# in 1 / dof (Abramowitz and Stegun, 26.7.5), which is accurate to five decimals in that range.
_T_95 = [
    12.706205,
    4.302653,
    3.182446,
    2.776445,
    2.570582,
    2.446912,
    2.364624,
    2.306004,
    2.262157,
    2.228139,
]
_T_95_SERIES_COEFFS = [1.959964, 2.372271, 2.822499, 2.555850, 1.589534]


def pearson(x: Column, y: Column) -> Column:
    """Compute Pearson's r. Return null, never NaN or an error, for fewer than two rows or a constant column."""
    x, y = _pairwise_complete(x, y)
    r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(is_non_constant(x) & is_non_constant(y), clamp_correlation(r))


def trend_line(x: Column, y: Column) -> Column:
    """Fit a least-squares regression of y on x and return a struct of ``slope, intercept, r2, n``.

    If x is constant, all fields but ``n`` are null. Otherwise, a constant y gives a slope of 0 and an r2 of 1.
    """
    x, y = _pairwise_complete(x, y)
    slope = when(is_non_constant(y), try_divide(covar_pop(x, y), var_pop(x))).otherwise(
        0.0
    )
    r2 = when(is_non_constant(y), F.pow(pearson(x, y), 2)).otherwise(1.0)
    return struct(
        when(is_non_constant(x), slope).alias("slope"),
        when(is_non_constant(x), avg(y) - slope * avg(x)).alias("intercept"),
        when(is_non_constant(x), r2).alias("r2"),
        count(x).alias("n"),
    )


def t_critical_95(dof: Column) -> Column:
    """Return the two-sided 95% critical value of Student's t with ``dof`` degrees of freedom."""
    series = sum(
        coefficient * F.pow(dof, -power)
        for power, coefficient in enumerate(_T_95_SERIES_COEFFS)
    )
    return when(dof > len(_T_95), series).otherwise(
        get(lit(_T_95), (dof - 1).cast("int"))
    )


def confidence_interval_95(
    mean: Column, standard_error: Column, critical_value: Column | float = Z_95
) -> list[Column]:
    """Return the ``interval_columns`` for ``mean`` plus or minus ``critical_value`` standard errors."""
    return interval_columns(
        mean - critical_value * standard_error, mean + critical_value * standard_error
    )


def interval_columns(low: Column, high: Column) -> list[Column]:
    """Return ``ci_low``, ``ci_high`` and ``leaning``, which is "unclear" unless the interval excludes zero."""
    leaning = when(low > 0, "positive").when(high < 0, "negative").otherwise("unclear")
    return [low.alias("ci_low"), high.alias("ci_high"), leaning.alias("leaning")]


def is_non_constant(value: Column | str) -> Column:
    """Check for at least two distinct values. Rounding error can give a constant column a non-zero variance."""
    return F.min(value) < F.max(value)


def clamp_correlation(r: Column) -> Column:
    """Clamp a correlation to [-1, 1] to correct floating-point error. NaN becomes null."""
    return when(F.abs(r) <= 1, r).when(~isnan(r), signum(r))


def _pairwise_complete(x: Column, y: Column) -> tuple[Column, Column]:
    return when(y.isNotNull(), x.cast("double")), when(x.isNotNull(), y.cast("double"))
