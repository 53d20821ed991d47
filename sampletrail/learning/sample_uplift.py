"""Estimate the revenue uplift of a first sample and recommend the next product for each creator.

Staff send samples to creators who already sell well, so post-sample revenue has selection bias. The estimator
is difference-in-differences. The treated change is a creator's revenue for a product in the month of the first
sample and the next, minus that of the two preceding months. The control change is the same quantity for
creators in the same tier who had no sample of the product by then. Subtracting it removes creator and seasonal
effects under the parallel trends assumption; it is no substitute for a randomised experiment.

A few viral videos generate most of the revenue, and these outliers are not trimmed. An estimate that depends on
such a video has high variance, and is shrunk correspondingly further towards its tier's mean.
"""

from __future__ import annotations

from datetime import date, timedelta
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from sampletrail.functions.aggregates import summarize, sum_measures
from sampletrail.functions.text import has_text
from sampletrail.models.attribution import SAMPLE_KEY, filter_attributable_shipments
from sampletrail.operators.materialize import broadcast_if_small, materialize
from sampletrail.plans.graph import open_models

# A tier is the number of digits in a view count, and a bigint has at most 19.
_HIGHEST_TIER = 19


def aggregate_monthly_metrics(tagged_snapshots: DataFrame) -> DataFrame:
    """Aggregate snapshot count, views, revenue and latest snapshot date by creator, product and month number."""
    valid_df = tagged_snapshots.filter(
        f"{has_text('creator_id')} AND date_file_excel IS NOT NULL"
    )
    return summarize(
        valid_df.selectExpr("*", f"{_month_number('date_file_excel')} AS month"),
        [*SAMPLE_KEY, "month"],
        snapshots="count(*)",
        **sum_measures(views="vv", revenue="video_revenue"),
        latest="max(date_file_excel)",
    )


def get_observation_period(monthly: DataFrame) -> tuple[int, date]:
    """Return the first month number and last date of the run of consecutive months with the most snapshots.

    A date with a mistyped year falls outside that run, so it affects neither bound.
    """
    months = sorted(
        summarize(
            monthly, ["month"], **sum_measures("snapshots"), latest="max(latest)"
        ).collect()
    )
    runs = [
        [row for _, row in run]
        for _, run in groupby(
            enumerate(months), lambda entry: entry[1].month - entry[0]
        )
    ]
    largest_run = max(
        runs, key=lambda run: sum(row.snapshots for row in run), default=None
    )
    return (
        (largest_run[0].month, largest_run[-1].latest) if largest_run else (0, date.min)
    )


def assign_creator_tiers(monthly: DataFrame) -> DataFrame:
    """For each month, assign creators active in the previous two a ``tier``: the digit count of their views."""
    shifted = monthly.selectExpr(
        "creator_id", "views", "explode(array(month + 1, month + 2)) AS month"
    )
    return summarize(shifted, ["creator_id", "month"], tier=_tier("sum(views)"))


def first_samples(intervals: DataFrame) -> DataFrame:
    """Return the month and cost of each creator's first sample of each product."""
    return summarize(
        filter_attributable_shipments(intervals).filter("sl > 0"),
        SAMPLE_KEY,
        sampled_in=_month_number("min(ngay_duyet_mau)"),
        cost="min_by(cost, struct(ngay_duyet_mau, cost IS NULL, cost))",
    )


def compute_observed_effects(
    monthly: DataFrame, tiers: DataFrame, samples: DataFrame, months: range
) -> DataFrame:
    """The mean ``effect`` of ``n`` first samples per product and tier, from those of the given month numbers.

    ``scatter`` is the samples' sum of squared deviations, and ``trend_variance`` what the uncertainty of the
    subtracted trends adds to the mean's variance. Most creators never touch a given product. Their change is
    0, so they are counted and never listed.
    """
    cohort_key = ["month", "tier", "prod_contain"]
    change_key = [*SAMPLE_KEY, "month"]
    population = tiers.filter(f"month >= {months.start} AND month < {months.stop}")
    signed_revenue = monthly.dropna(subset=["prod_contain"]).selectExpr(
        *SAMPLE_KEY,
        """stack(4, month - 1, revenue, month, revenue, month + 1, -revenue, month + 2, -revenue)
            AS (month, change)""",
    )
    changes = summarize(signed_revenue, change_key, change="double(sum(change))")

    exposed = population.join(samples, "creator_id").filter("sampled_in <= month + 1")
    controls = changes.join(exposed, change_key, "left_anti").join(
        population, ["creator_id", "month"]
    )
    trends = (
        summarize(
            exposed,
            cohort_key,
            exposed="count(*)",
            treated="count_if(sampled_in = month)",
        )
        .join(
            summarize(population, cohort_key[:2], creators="count(*)"), cohort_key[:2]
        )
        .join(
            summarize(
                controls,
                cohort_key,
                total="sum(change)",
                squares="sum(change * change)",
            ),
            cohort_key,
            "left",
        )
        .filter("creators > exposed")
        .selectExpr(
            "*",
            "creators - exposed AS controls",
            "coalesce(total, 0) / controls AS trend",
        )
        .selectExpr(
            *cohort_key,
            "trend",
            "treated * greatest(squares / controls - trend * trend, 0) / controls AS shared_variance",
        )
    )

    treated = (
        exposed.filter("sampled_in = month")
        .join(changes, change_key, "left")
        .join(trends, cohort_key)
    )
    return summarize(
        treated.selectExpr("*", "coalesce(change, 0) - trend AS excess"),
        ["prod_contain", "tier"],
        n="count(*)",
        effect="avg(excess)",
        scatter="count(*) * var_pop(excess)",
        trend_variance="avg(shared_variance) / count(*)",
    )


def estimate_uplift(effects: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate ``expected_uplift`` and its ``standard_error`` for each of the ``products`` in every tier.

    Uses empirical Bayes shrinkage: a product's own effect is weighted by the fraction of its variance due to true
    differences between the tier's products. ``evidence`` gives the basis of the estimate: 'product and tier',
    'tier' alone, 'product' in the other tiers, or 'none', in which case the estimate is null. The standard error
    is null where it cannot be estimated from a single sample.
    """
    window = "OVER (PARTITION BY tier)"
    stats = (
        effects.selectExpr(
            "*",
            f"sum(n) {window} AS tier_n",
            f"sum(n * effect) {window} / sum(n) {window} AS tier_effect",
        )
        .selectExpr("*", "n * pow(effect - tier_effect, 2) AS between_products")
        # Add one pseudo-observation of the tier's variance, so that a single-sample product has non-zero variance.
        .selectExpr(
            "*",
            f"try_divide(sum(scatter + between_products) {window}, tier_n - 1) AS lent",
        )
        .selectExpr("*", "(scatter + lent) / n / n + trend_variance AS noise")
        .selectExpr(
            "*",
            f"greatest(sum(between_products - n * (1 - n / tier_n) * noise) {window} / tier_n, 0) AS signal",
            f"sum(pow(n / tier_n, 2) * noise) {window} AS tier_noise",
        )
        .selectExpr("*", "coalesce(try_divide(signal, signal + noise), 0) AS trust")
    )

    def build_estimate(
        evidence: str, sample_count: str, uplift: str, variance: str
    ) -> str:
        return f"""struct('{evidence}' AS evidence, bigint({sample_count}) AS samples_observed,
            bigint(round(double({uplift}))) AS expected_uplift, bigint(round(sqrt({variance}))) AS standard_error)"""

    shrunk = (
        "tier_effect + trust * (effect - tier_effect)",
        "trust * noise + pow(1 - trust, 2) * tier_noise",
    )
    pooled = (
        "sum(n * effect) / sum(n)",
        "if(every(noise IS NOT NULL), sum(pow(n, 2) * noise), NULL) / pow(sum(n), 2)",
    )
    by_both = stats.selectExpr(
        "prod_contain",
        "tier",
        f"{build_estimate('product and tier', 'n', *shrunk)} AS by_both",
    )
    by_tier = summarize(
        stats,
        ["tier"],
        by_tier=build_estimate(
            "tier", "sum(n)", "max(tier_effect)", "max(signal + tier_noise)"
        ),
    )
    by_product = summarize(
        stats, ["prod_contain"], by_product=build_estimate("product", "sum(n)", *pooled)
    )
    return (
        products.selectExpr("*", f"explode(sequence(1, {_HIGHEST_TIER})) AS tier")
        .join(by_both, ["prod_contain", "tier"], "left")
        .join(by_tier, "tier", "left")
        .join(by_product, "prod_contain", "left")
        .selectExpr(
            "*",
            f"coalesce(by_both, by_tier, by_product, {build_estimate('none', '0', 'NULL', 'NULL')}) AS chosen",
        )
        .select(*products.columns, "tier", "chosen.*")
    )


def learned_sample_uplift(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Recommend to each recently active creator the unsampled product with the highest uplift net of cost.

    ``worth_sending`` is true if the uplift exceeds the cost. Creators are active if they have a snapshot in the last
    two full months or later. Data after ``as_of`` is ignored; it defaults to the end of ``get_observation_period``.
    """
    tagged, intervals = open_models(spark, data_dir).together(
        "tagged_snapshots", "intervals"
    )
    if as_of:
        tagged = tagged.filter(f"date_file_excel <= DATE'{as_of}'")
        intervals = intervals.filter(f"ngay_duyet_mau <= DATE'{as_of}'")
    monthly = materialize(aggregate_monthly_metrics(tagged))
    samples = materialize(first_samples(intervals))
    first_month, last_day = get_observation_period(monthly)
    last_day = min(as_of or last_day, date.max - timedelta(1))
    last_month, current_month = (
        day.year * 12 + day.month for day in (last_day, last_day + timedelta(1))
    )

    effects = compute_observed_effects(
        monthly,
        materialize(assign_creator_tiers(monthly)),
        samples,
        range(first_month + 2, current_month - 1),
    )
    costs = summarize(
        samples,
        ["prod_contain"],
        sample_cost="coalesce(percentile_approx(cost, 0.5), 0)",
    )
    # Sampled products are labels from the keyword rules, so there are few candidates per creator.
    estimates = broadcast_if_small(
        materialize(estimate_uplift(materialize(effects), costs))
    )

    recent = monthly.filter(f"month BETWEEN {current_month - 2} AND {last_month}")
    active_creators = summarize(recent, ["creator_id"], tier=_tier("sum(views)"))
    candidates = active_creators.join(estimates, "tier").join(
        samples, list(SAMPLE_KEY), "left_anti"
    )
    output_cols = (
        "prod_contain",
        "evidence",
        "samples_observed",
        "expected_uplift",
        "standard_error",
        "sample_cost",
    )
    rank_key = f"struct(expected_uplift - sample_cost AS expected_gain, -sample_cost AS thrift, {', '.join(output_cols)})"
    return summarize(
        candidates, ["creator_id", "tier"], best=f"max({rank_key})"
    ).selectExpr(
        "creator_id",
        "tier",
        *(f"best.{name}" for name in (*output_cols, "expected_gain")),
        "(best.expected_gain > 0) IS TRUE AS worth_sending",
    )


def _tier(views: str) -> str:
    return f"length(string(greatest({views}, 0)))"


def _month_number(day: str) -> str:
    return f"(year({day}) * 12 + month({day}))"
