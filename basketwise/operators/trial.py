"""Estimate offer uplift from an A/B test in which each visit's recommendations were randomly shown or withheld.

Random assignment makes the difference in means unbiased. It is reported for three segments of visits:

``all_visits``  all visits, giving the effect on the average receipt
``with_list``   visits with at least one recommendation, which account for the entire effect
``placebo``     visits with no recommendations, which should show no effect
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    size,
    sqrt,
    try_divide,
    var_samp,
    when,
    zeroifnull,
)

from basketwise.functions.lists import or_empty
from basketwise.operators.skew import join_lookup
from basketwise.operators.uplift import Z_SCORE_95

MEASURES = ("amount", "lines", "listed_amount", "listed_lines")


def trial_uplift(visits: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the per-visit ``uplift`` over control, with a 95% confidence interval, for each segment and measure.

    The measures are amount paid and line count, both overall and for recommended products only. Input rows are
    deduplicated, and visits without sales and null amounts count as 0. Visits with no recorded assignment are
    excluded from the comparison and counted in ``n_unrecorded``.
    """
    visits = visits.select("visit_id", "shown", or_empty("recommendations")).distinct()
    lines = sales.select("sale_id", "visit_id", "product_id", "amount").distinct()
    in_recs = array_contains("recommendations", col("product_id"))
    by_visit = join_lookup(
        lines, visits, "visit_id", spread_by=["sale_id"], keys_as_in=sales
    ).groupBy("visit_id")
    totals = by_visit.agg(
        F.sum("amount"),
        count("*"),
        F.sum(when(in_recs, col("amount"))),
        count_if(in_recs),
    )
    segment = when(size("recommendations") > 0, "with_list").otherwise("placebo")
    observations = (
        visits.join(totals.toDF("visit_id", *MEASURES), "visit_id", "left")
        .withColumn("visits", explode(array(lit("all_visits"), segment)))
        .unpivot(["visits", "shown"], list(MEASURES), "measure", "value")
    )
    treated, control = (
        when(col("shown") == is_shown, zeroifnull("value"))
        for is_shown in (True, False)
    )
    stats = observations.groupBy("visits", "measure").agg(
        count(treated).alias("n_shown"),
        count(control).alias("n_withheld"),
        count_if(col("shown").isNull()).alias("n_unrecorded"),
        avg(control).alias("baseline"),
        (avg(treated) - avg(control)).alias("uplift"),
        sqrt(
            var_samp(treated) / count(treated) + var_samp(control) / count(control)
        ).alias("std_error"),
    )
    uplift = col("uplift")
    margin = Z_SCORE_95 * col("std_error")
    return stats.withColumns(
        {
            "ci_low": uplift - margin,
            "ci_high": uplift + margin,
            "relative_uplift": try_divide(uplift, "baseline"),
        }
    )
