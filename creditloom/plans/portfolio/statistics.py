"""Portfolio statistics: correlations, population drift, approximate quantiles and sketches."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.credit import is_risky
from creditloom.functions.dates import real_date
from creditloom.functions.numbers import zero_if_null, total
from creditloom.functions.text import folded
from creditloom.sources.book import LoanBook
from creditloom.sources.constants import create_literal_df
from creditloom.sources.schema import code_column

RISK_FACTORS = (
    "annual_inc",
    "delinq_2yrs",
    "dti",
    "funded_amount",
    "inq_last_6mths",
    "int_rate",
    "open_acc",
    "pub_rec",
    "revol_bal",
    "revol_util",
)
MIX_ATTRIBUTES = ("grade", "purpose", "state", "home_ownership")
SPREAD_MEASURES = ("funded_amount", "int_rate", "annual_inc", "dti")
PERCENTILES = (1, 25, 50, 75, 95, 99)


def compute_correlations(
    book: LoanBook, factors: Sequence[str] = RISK_FACTORS
) -> DataFrame:
    """Compute pairwise Pearson correlations among the factors and ``risky``, dropping nulls per pair."""
    variables = sorted([*factors, "risky"])
    pairs = list(combinations(range(len(variables)), 2))
    loans = book.loans_with(
        "loan_terms", "applicant_snapshot", codes=["loan_status"]
    ).withColumn("risky", is_risky())
    values = F.array(*(F.col(name).cast("double") for name in variables))
    x, y = (
        F.get("values", F.get(F.lit(list(indices)), "pair"))
        for indices in zip(*pairs, strict=True)
    )
    # Compare min and max: a constant column's standard deviation is not exactly 0 after merging partitions.
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    coefficient = F.when(
        both_vary,
        F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")),
    )
    correlations = (
        loans.select(values.alias("values"))
        .select(
            "values",
            F.explode(F.sequence(F.lit(0), F.lit(len(pairs) - 1))).alias("pair"),
        )
        .select("pair", x.alias("x"), y.alias("y"))
        .dropna()
        .groupBy("pair")
        .agg(F.count("*").alias("observations"), coefficient.alias("correlation"))
    )
    pair_rows = [
        (pair_id, variables[first], variables[second])
        for pair_id, (first, second) in enumerate(pairs)
    ]
    all_pairs = create_literal_df(
        book.spark, pair_rows, "pair int, variable_a string, variable_b string"
    )
    return (
        all_pairs.join(correlations, "pair", "left")
        .withColumn("observations", zero_if_null("observations"))
        .drop("pair")
    )


def compute_mix_drift(book: LoanBook) -> DataFrame:
    """Compute each attribute's population stability index (PSI) between consecutive application years.

    Additive smoothing of 0.5 per category keeps the index finite when a category is absent from either year.
    """
    loans = book.loans_with(
        "application", "application_address", "employment", codes=MIX_ATTRIBUTES
    )
    categories = [
        F.col(code_column(attribute)).alias(attribute) for attribute in MIX_ATTRIBUTES
    ]
    counts = (
        loans.select(
            F.year(real_date("application_date")).alias("seen_in"), *categories
        )
        .dropna(subset=["seen_in"])
        .unpivot("seen_in", list(MIX_ATTRIBUTES), "attribute", "category")
        .groupBy("attribute", "seen_in", "category")
        .count()
    )
    is_current_year = F.col("seen_in") == F.col("year")
    year_over_year = (
        counts.withColumn("year", F.explode(F.array("seen_in", F.col("seen_in") + 1)))
        .groupBy("attribute", "year", "category")
        .agg(
            total(F.when(is_current_year, F.col("count"))).alias("now"),
            total(F.when(~is_current_year, F.col("count"))).alias("before"),
        )
    )

    def compute_smoothed_share(column: str) -> Column:
        return (F.col(column) + 0.5) / F.sum(F.col(column) + 0.5).over(
            Window.partitionBy("attribute", "year")
        )

    current_share = compute_smoothed_share("now")
    previous_share = compute_smoothed_share("before")
    return (
        year_over_year.withColumn(
            "shift",
            (current_share - previous_share) * F.log(current_share / previous_share),
        )
        .groupBy("attribute", "year")
        .agg(
            F.sum("now").alias("loans"),
            F.sum("before").alias("previous_loans"),
            F.count("*").cast("int").alias("categories"),
            F.sum("shift").alias("stability_index"),
        )
        .filter((F.col("loans") > 0) & (F.col("previous_loans") > 0))
    )


def estimate_quantiles(
    book: LoanBook, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 5_000
) -> DataFrame:
    """Estimate percentiles of amount, rate, income and DTI per grade, with rank error at most ``n / accuracy``."""
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.count(measure).alias("n"),
            F.percentile_approx(
                F.col(measure).cast("double"), fractions, accuracy
            ).alias("estimates"),
        )
        for measure in SPREAD_MEASURES
    ]
    return (
        book.loans_with("loan_terms", "applicant_snapshot", codes=["grade"])
        .groupBy("grade_code")
        .agg(F.array(*summaries).alias("summaries"))
        .select("grade_code", F.inline("summaries"))
        .select(
            "grade_code",
            "measure",
            "n",
            F.posexplode("estimates").alias("index", "estimate"),
        )
        .select(
            "grade_code",
            "measure",
            F.get(F.lit(list(percentiles)), "index").alias("percentile"),
            "n",
            "estimate",
        )
    )


def borrower_sketches(book: LoanBook, precision_bits: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of borrower IDs per state and year. Relative error is about 0.8% at 14 bits."""
    applications = book["application"].join(
        book["application_address"], "application_id"
    )
    return (
        book.catalog.with_codes(applications, "state")
        .withColumn("year", F.year(real_date("application_date")))
        .filter(F.col("year").isNotNull() & F.col("state_code").isNotNull())
        .groupBy("state_code", "year")
        .agg(
            F.count("*").alias("applications"),
            F.hll_sketch_agg("borrower_id", precision_bits).alias("sketch"),
        )
    )


def estimate_distinct_borrowers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct borrowers, with all subtotals, by merging ``borrower_sketches`` from one or more books."""
    level = F.get(
        F.lit(["state_year", "state", "year", "all"]), F.grouping_id().cast("int")
    )
    return (
        sketches.cube("state_code", "year")
        .agg(
            level.alias("level"),
            F.sum("applications").alias("applications"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("borrowers"),
        )
        .select("level", "state_code", "year", "applications", "borrowers")
    )


def find_frequent_titles(
    employment: DataFrame, inverse_support: int = 200
) -> DataFrame:
    """Return job titles that account for at least ``1 / inverse_support`` of all non-blank titles.

    Case, accents and surrounding spaces are ignored. The first pass finds candidates using a fixed-size
    sketch with no false negatives. The second pass counts them exactly, without shuffling the long tail.
    """
    titles = employment.select(F.trim(folded("emp_title")).alias("title")).filter(
        F.col("title") != ""
    )
    candidates = titles.stat.freqItems(
        ["title"], support=0.5 / inverse_support
    ).first()[0]
    return (
        titles.groupBy(
            F.when(F.col("title").isin(candidates), F.col("title")).alias("title")
        )
        .agg(F.count("*").alias("estimate"))
        .agg(
            F.collect_list(F.struct("title", "estimate")).alias("counted"),
            F.sum("estimate").alias("total"),
        )
        .select(F.inline("counted"), "total")
        .filter(
            F.col("title").isNotNull()
            & (F.col("estimate") * inverse_support >= F.col("total"))
        )
    )
