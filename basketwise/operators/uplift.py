"""Estimate the uplift in basket size from showing an offer.

Offers were not randomly assigned, and acceptance depends on the basket itself, so accepted and declined offers
are never compared. Instead, baskets that were shown recommendations (treated) are compared with similar baskets
that were not (control), using increasingly strict matching criteria:

``unadjusted``      all baskets in the offer period
``same_shop_week``  matched on shop and week, which controls for seasonality and location
``same_customer``   matched on customer, which controls for each customer's propensity to receive offers
``personal_card``   matched on customer, for cards with at most about one basket per day. The ``preferred`` estimate
``shared_card``     matched on customer, for all other cards. These merge many people's visits, making baskets both
                    larger and more likely to have an offer, so this stratum overstates the effect
``blank_list``      matched on the number of logged calls, with controls whose calls all returned empty lists. This
                    controls for whatever triggers a call from the checkout, but the sample is small
``placebo``         empty lists versus no call, on the same personal card. Nothing was shown, so any effect here
                    is bias that also affects ``personal_card``
``shared_placebo``  the placebo comparison on shared cards

The sales data has no prices, so basket size is measured as the number of lines or distinct products.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    greatest,
    inline,
    lit,
    sqrt,
    struct,
    var_pop,
    when,
)

from basketwise.functions.dates import week_start
from basketwise.operators.offers import baskets_with_offers, offer_period
from basketwise.operators.splits import lines_between

MEASURES = ("lines", "products")
# Critical value for a two-sided 95% confidence interval.
Z_SCORE_95 = 1.96


def offer_uplift(
    sales: DataFrame, offer_log: DataFrame, *, personal_baskets_per_day: float = 1.0
) -> DataFrame:
    """Estimate the ``uplift`` per basket and its 95% confidence interval for each comparison and size measure.

    A card is considered shared if it averages more than ``personal_baskets_per_day`` over the offer period.
    A comparison is omitted if none of its groups contains both treated and control baskets.
    """
    first_day, last_day = offer_period(offer_log)
    n_days = (last_day - first_day).days + 1 if last_day else 0
    baskets = baskets_with_offers(lines_between(sales, first_day, last_day), offer_log)
    was_shown = col("n_shown") > 0
    has_call = col("n_offers") > 0
    customer = col("contact_id")
    comparisons = array(
        _comparison_assignment("unadjusted", was_shown),
        _comparison_assignment(
            "same_shop_week", was_shown, col("shop_id"), week_start("sale_day")
        ),
        _comparison_assignment("same_customer", was_shown, customer),
        _comparison_assignment("personal_card", was_shown, customer),
        _comparison_assignment(
            "blank_list", when(has_call, was_shown), col("n_offers")
        ),
        _comparison_assignment("placebo", when(~was_shown, has_call), customer),
    )
    size_columns = (col(f"n_{name}").cast("double").alias(name) for name in MEASURES)
    observations = baskets.select(inline(comparisons), *size_columns)
    group_stats = _group_moments(observations.filter(col("treated").isNotNull()))
    is_shared = col("n1") + col("n0") > personal_baskets_per_day * n_days
    method = col("method")
    stratum = when(is_shared & (method == "personal_card"), "shared_card")
    stratum = stratum.when(
        is_shared & (method == "placebo"), "shared_placebo"
    ).otherwise(method)

    uplift = col("uplift")
    margin = Z_SCORE_95 * col("std_error")
    return _pooled_differences(group_stats.withColumn("method", stratum)).withColumns(
        {
            "ci_low": uplift - margin,
            "ci_high": uplift + margin,
            "relative_uplift": uplift / col("baseline"),
            "preferred": col("method") == "personal_card",
        }
    )


def _comparison_assignment(
    method: str,
    treated: Column,
    group: Column | None = None,
    week: Column | None = None,
) -> Column:
    """Build a basket's group keys and treatment flag for one comparison; a null ``treated`` excludes the basket."""
    return struct(
        lit(method).alias("method"),
        lit(group).cast("bigint").alias("group"),
        lit(week).cast("date").alias("week"),
        treated.alias("treated"),
    )


def _group_moments(observations: DataFrame) -> DataFrame:
    """Compute the count, mean and variance of treated (1) and control (0) baskets, for groups that have both."""
    arms = {"1": col("treated"), "0": ~col("treated")}

    def build_moments(measure: str) -> Column:
        values = {arm: when(in_arm, col(measure)) for arm, in_arm in arms.items()}
        means = (avg(value).alias(f"mean{arm}") for arm, value in values.items())
        variances = (
            var_pop(value).alias(f"variance{arm}") for arm, value in values.items()
        )
        return struct(lit(measure).alias("measure"), *means, *variances)

    group_stats = observations.groupBy("method", "group", "week").agg(
        *(count_if(in_arm).alias(f"n{arm}") for arm, in_arm in arms.items()),
        array(*map(build_moments, MEASURES)).alias("moments"),
    )
    return group_stats.filter((col("n1") > 0) & (col("n0") > 0)).select(
        "method", "n1", "n0", inline("moments")
    )


def _pooled_differences(group_stats: DataFrame) -> DataFrame:
    """Estimate the treatment effect on basket size and its robust standard error, using group fixed effects."""
    n1 = col("n1").cast("double")
    n0 = col("n0").cast("double")
    n = n1 + n0
    mean_diff = col("mean1") - col("mean0")
    weight = n1 * n0 / n
    # Residuals have two components: within-arm variance and the group's deviation from the pooled effect.
    # Both are corrected for the degree of freedom used to fit the group's intercept.
    dof_correction = n / (n - 1)
    within_term = (
        dof_correction * weight * (n0 * col("variance1") + n1 * col("variance0")) / n
    )
    deviation_weight = dof_correction * weight * (n1**3 + n0**3) / n**3

    uplift = F.sum(weight * mean_diff) / F.sum(weight)
    # Expand sum(deviation_weight * (mean_diff - uplift)^2) so it can be computed in a single pass.
    sum_sq_diffs, sum_diffs, sum_weights = (
        F.sum(deviation_weight * mean_diff**power) for power in (2, 1, 0)
    )
    between_term = sum_sq_diffs - 2 * uplift * sum_diffs + uplift**2 * sum_weights
    return group_stats.groupBy("method", "measure").agg(
        F.sum("n1").alias("n_treated"),
        F.sum("n0").alias("n_control"),
        (F.sum(weight * col("mean0")) / F.sum(weight)).alias("baseline"),
        uplift.alias("uplift"),
        (
            sqrt(F.sum(within_term) + greatest(between_term, lit(0.0))) / F.sum(weight)
        ).alias("std_error"),
    )
