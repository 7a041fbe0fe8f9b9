"""Named analytical queries over the warehouse star schema.

Each query reads the fact tables of a data set, counts every natural key once
(latest load wins), joins the area and industry dimensions and answers one
question about shares, wages or unemployment. Every function takes
`(spark, data_dir, ...)` and returns a lazy DataFrame.

Measures are stored as decimals; arithmetic stays decimal up to the final
rounding, which is half away from zero, and results are returned as doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.numeric import round_decimal
from strata.operators.facts import annual_rate_star, industry_star, star
from strata.operators.ordering import exact_quantiles, with_previous
from strata.operators.series import (
    first_value,
    growth_pct,
    previous_value,
    quantile_bucket,
    whole_series,
    window_means,
)
from strata.sources.tables import Tables

FOCAL = "Technology"
TOTAL = "Total"

D = "double"


def share_yoy(spark: SparkSession, data_dir: str, industry: str = FOCAL) -> DataFrame:
    """Focal-industry employment share per area and year, the previous year's
    share (gaps bridged) and the yearly change at 2 decimals."""
    f = industry_star(Tables(spark, data_dir), "employment", industry, measures=["employment_pct"])
    prev = previous_value("employment_pct")
    return f.select(
        "year", "country_code", "country_name",
        F.col("employment_pct").cast(D).alias("employment_pct"),
        prev.cast(D).alias("prev_year_pct"),
        round_decimal(F.col("employment_pct") - prev, 2).cast(D).alias("yoy_change"),
    ).orderBy("year", "country_name", "country_code")


def wage_index(spark: SparkSession, data_dir: str, industry: str = FOCAL) -> DataFrame:
    """Focal-industry PPP wage as an index (1 decimal) of that year's plain
    mean across areas. The per-year mean has one row per year and is broadcast."""
    f = industry_star(Tables(spark, data_dir), "wage", industry, measures=["wage_annual_usd_ppp"])
    totals = f.groupBy("year").agg(F.sum("wage_annual_usd_ppp").alias("_sum"),
                                   F.count("wage_annual_usd_ppp").cast("decimal(10,0)").alias("_n"))
    out = f.join(F.broadcast(totals), "year", "left")
    # one exact division: a mean cut to a few decimals would misplace ties
    idx = round_decimal(F.try_divide(F.col("wage_annual_usd_ppp") * F.col("_n") * 100, F.col("_sum")), 1)
    return out.select(
        "year", "country_code", "country_name",
        F.col("wage_annual_usd_ppp").cast(D).alias("wage_annual_usd_ppp"),
        idx.cast(D).alias("index_vs_average"),
    )


def shock_vs_baseline(spark: SparkSession, data_dir: str, start: int = 2019, end: int = 2023) -> DataFrame:
    """Annual unemployment of `start`-`end` less each area's first year in that
    range. The range is applied before the window, so an area lacking `start`
    uses its first later year."""
    f = annual_rate_star(Tables(spark, data_dir), start, end)
    b = first_value("unemployment_rate")
    return f.select(
        "year", "country_code", "country_name",
        F.col("unemployment_rate").cast(D).alias("unemployment_rate"),
        round_decimal(F.col("unemployment_rate") - b, 2).cast(D).alias("change_from_2019_baseline"),
    )


def latest_year_rows(f: DataFrame) -> DataFrame:
    """Rows of the greatest year in `f`, one year for all areas.

    The maximum is a one-row aggregate, broadcast into an equi-join on year.
    """
    latest = f.agg(F.max("year").alias("_latest_year"))
    return f.join(F.broadcast(latest), F.col("year") == F.col("_latest_year"), "inner").drop("_latest_year")


def latest_composition(spark: SparkSession, data_dir: str, total: str = TOTAL) -> DataFrame:
    """Industry shares in the latest year overall (found with the total row
    included), without the total row, largest share first per area."""
    f = industry_star(Tables(spark, data_dir), "employment", measures=["employment_pct"])
    rows = latest_year_rows(f).where(F.col("industry") != F.lit(total))
    return rows.select(
        "country_code", "country_name", "industry",
        F.col("employment_pct").cast(D).alias("employment_pct"),
    ).orderBy(F.col("country_name"), F.col("employment_pct").desc_nulls_first(), F.col("country_code"))


def wage_premium(spark: SparkSession, data_dir: str, industry: str = FOCAL, total: str = TOTAL) -> DataFrame:
    """Focal-industry wage over the all-industries wage per area and year (2 dp).
    Only area-years holding both rows appear."""
    t = Tables(spark, data_dir)
    f = industry_star(t, "wage", measures=["wage_annual_usd_ppp"])
    f = f.where(F.col("industry").isin(industry, total))
    is_focal = F.col("industry") == F.lit(industry)
    is_total = F.col("industry") == F.lit(total)
    w = F.col("wage_annual_usd_ppp")
    g = f.groupBy("country_code", "country_name", "year").agg(
        F.max(F.when(is_focal, w)).alias("tech"),
        F.max(F.when(is_total, w)).alias("avg"),
        F.count(F.when(is_focal, F.lit(1))).alias("_n_focal"),
        F.count(F.when(is_total, F.lit(1))).alias("_n_total"),
    ).where((F.col("_n_focal") > 0) & (F.col("_n_total") > 0))
    return g.select(
        "year", "country_code", "country_name",
        F.col("tech").cast(D).alias("tech_wage_ppp"),
        F.col("avg").cast(D).alias("avg_wage_ppp"),
        round_decimal(F.try_divide(F.col("tech"), F.col("avg")), 2).cast(D).alias("tech_premium_ratio"),
    )


def did_by_entity(spark: SparkSession, data_dir: str, pre=(2015, 2019), post=(2020, 2022)) -> DataFrame:
    """Change of mean unemployment from the pre to the post window per area
    (3 dp), and its difference from the previous area in name order.

    The previous area comes from a distributed global row number over the
    per-area aggregate, joined to itself on row number - 1.
    """
    f = annual_rate_star(Tables(spark, data_dir), min(pre[0], post[0]), max(pre[1], post[1]))
    m = window_means(f, "unemployment_rate", {"pre": pre, "post": post}, entity=["country_code", "country_name"],
                     as_double=False)
    m = m.withColumn("delta", round_decimal(F.col("post_avg") - F.col("pre_avg"), 3))
    m = with_previous(m, "delta", ["country_name", "country_code"], "_prev_delta")
    return m.select(
        "country_code", "country_name",
        F.col("pre_avg").cast(D).alias("pre_avg"),
        F.col("post_avg").cast(D).alias("post_avg"),
        F.col("delta").cast(D).alias("delta"),
        (F.col("delta") - F.col("_prev_delta")).cast(D).alias("did_estimate"),
    )


def _focal_wage_growth(spark: SparkSession, data_dir: str, industry: str) -> DataFrame:
    f = industry_star(Tables(spark, data_dir), "wage", industry)
    f = f.withColumn("yoy_growth_pct", growth_pct("wage_annual_usd_ppp"))
    return f.where(F.col("yoy_growth_pct").isNotNull())


def growth_quartiles(spark: SparkSession, data_dir: str, industry: str = FOCAL) -> DataFrame:
    """Quartile (NTILE 4, ties by year) of each year's focal-industry wage
    growth within its area; growth is rounded to 2 dp before ranking."""
    g = _focal_wage_growth(spark, data_dir, industry)
    return g.select(
        "country_code", "country_name", "year",
        F.col("yoy_growth_pct").cast(D).alias("yoy_growth_pct"),
        quantile_bucket(4, ["yoy_growth_pct", "year"]).alias("growth_quartile"),
    )


def median_vs_mean(spark: SparkSession, data_dir: str, industry: str = FOCAL) -> DataFrame:
    """Exact median and mean of each area's focal-industry PPP wage over all
    years, and mean minus median at 0 dp. A per-area series is one row per
    year, so the exact median's buffer is small."""
    f = industry_star(Tables(spark, data_dir), "wage", industry, measures=["wage_annual_usd_ppp"])
    w = F.col("wage_annual_usd_ppp").cast(D)
    g = f.groupBy("country_code", "country_name").agg(
        F.percentile(w, 0.5).alias("median"), F.avg(F.col("wage_annual_usd_ppp").cast("decimal(24,14)")).alias("mean"))
    return g.select(
        "country_code", "country_name",
        F.col("median").alias("median_tech_wage_ppp"),
        F.col("mean").cast(D).alias("mean_tech_wage_ppp"),
        F.round(F.col("mean") - F.col("median").try_cast("decimal(38,12)"), 0).cast(D).alias("mean_minus_median"),
    )


def approx_median_vs_mean(spark: SparkSession, data_dir: str, industry: str = FOCAL,
                          accuracy: int = 10000) -> DataFrame:
    """As `median_vs_mean`, but the median is `percentile_approx` (rank error
    at most n / accuracy), for series too long to buffer exactly."""
    f = industry_star(Tables(spark, data_dir), "wage", industry, measures=["wage_annual_usd_ppp"])
    w = F.col("wage_annual_usd_ppp").cast(D)
    g = f.groupBy("country_code", "country_name").agg(
        F.percentile_approx(w, 0.5, accuracy).alias("median"), F.avg(F.col("wage_annual_usd_ppp").cast("decimal(24,14)")).alias("mean"))
    return g.select(
        "country_code", "country_name",
        F.col("median").alias("median_tech_wage_ppp"),
        F.col("mean").cast(D).alias("mean_tech_wage_ppp"),
        F.round(F.col("mean") - F.col("median").try_cast("decimal(38,12)"), 0).cast(D).alias("mean_minus_median"),
    )


def growth_outliers(spark: SparkSession, data_dir: str, industry: str = FOCAL) -> DataFrame:
    """Classify each year's focal-industry wage growth against the area's
    mean +/- one sample standard deviation of its rounded growth values."""
    g = _focal_wage_growth(spark, data_dir, industry)
    area = whole_series()
    mean = F.avg("yoy_growth_pct").over(area)
    std = F.stddev_samp(F.col("yoy_growth_pct").cast(D)).over(area)
    g = g.withColumn("_mean", mean).withColumn("_std", std)
    x = F.col("yoy_growth_pct")
    # |x - mean| > std, squared and multiplied out over whole hundredths, so that ties are exact
    cents = F.round(x * 100, 0).cast("decimal(12,0)")
    n, total = F.count(x).over(area).cast("decimal(4,0)"), F.sum(cents).over(area).cast("decimal(14,0)")
    squares = F.sum((cents * cents).cast("decimal(24,0)")).over(area).cast("decimal(26,0)")
    off = (n * cents - total).cast("decimal(15,0)")
    outside = (n - 1) * off * off > n * (n * squares - total * total)
    cls = (
        F.when(outside & (off > 0), F.lit("high outlier"))
        .when(outside & (off < 0), F.lit("low outlier"))
        .otherwise(F.lit("normal"))
    )
    return g.select(
        "country_code", "country_name", "year",
        x.cast(D).alias("yoy_growth_pct"),
        round_decimal(F.col("_mean"), 2).cast(D).alias("country_mean"),
        F.round(F.col("_std").try_cast("decimal(38,12)"), 2).cast(D).alias("country_stddev"),
        cls.alias("classification"),
    )


def rate_series(spark: SparkSession, data_dir: str, start_year: int = 2010, end_year: int = 2024) -> DataFrame:
    """Annual all-ages unemployment per area for an inclusive year range."""
    f = annual_rate_star(Tables(spark, data_dir), start_year, end_year)
    return f.select(
        "year", "country_code", "country_name",
        F.col("unemployment_rate").cast(D).alias("unemployment_rate"),
    ).orderBy("year", "country_name", "country_code")


def composition_at(spark: SparkSession, data_dir: str, year: int = 2023, total: str = TOTAL) -> DataFrame:
    """Industry shares of every area in one year, without the total row."""
    t = Tables(spark, data_dir)
    facts = t.employment_facts.where(F.col("year") == year)
    f = star(facts, "employment", t.countries, t.industries).where(F.col("industry") != F.lit(total))
    return f.select(
        "country_code", "country_name", "industry",
        F.col("employment_pct").cast(D).alias("employment_pct"),
    ).orderBy(F.col("country_name"), F.col("employment_pct").desc_nulls_first(), F.col("country_code"))


def change_since_start(spark: SparkSession, data_dir: str, start_year: int = 2015, end_year: int = 2024) -> DataFrame:
    """Unemployment less the first year of the area's whole series (2 dp),
    shown for a year range. The range filter comes after the window, so the
    baseline may lie before `start_year`."""
    f = annual_rate_star(Tables(spark, data_dir))
    b = first_value("unemployment_rate")
    out = f.select(
        "country_code", "country_name", "year",
        F.col("unemployment_rate").cast(D).alias("unemployment_rate"),
        round_decimal(F.col("unemployment_rate") - b, 2).cast(D).alias("change_from_baseline"),
    )
    return out.where(F.col("year").between(start_year, end_year))


def latest_wages(spark: SparkSession, data_dir: str, start_year: int = 2010, end_year: int = 2024,
                 total: str = TOTAL) -> DataFrame:
    """PPP wages by industry, without the total row, in the latest year of a
    range; the total row is removed before the latest year is found."""
    t = Tables(spark, data_dir)
    facts = t.wage_facts.where(F.col("year").between(start_year, end_year))
    f = star(facts, "wage", t.countries, t.industries).where(F.col("industry") != F.lit(total))
    rows = latest_year_rows(f)
    return rows.select(
        "country_code", "country_name", "industry", "year",
        F.col("wage_annual_usd_ppp").cast(D).alias("wage_annual_usd_ppp"),
    )


def youth_gap(spark: SparkSession, data_dir: str, youth: str = "15-24", overall: str = "total") -> DataFrame:
    """Annual youth unemployment against the all-ages rate per area and year:
    both rates, the gap in points and the ratio (2 dp). Area-years lacking
    either rate give no row."""
    t = Tables(spark, data_dir)
    f = t.unemployment_facts.where(F.col("month").isNull() & F.col("age_group").isin(youth, overall))
    f = star(f, "unemployment", t.countries, measures=["unemployment_rate"])
    r = F.col("unemployment_rate")
    g = f.groupBy("country_code", "country_name", "year").agg(
        F.max(F.when(F.col("age_group") == youth, r)).alias("y"), F.max(F.when(F.col("age_group") == overall, r)).alias("o"))
    g = g.where(F.col("y").isNotNull() & F.col("o").isNotNull())
    return g.select("country_code", "country_name", "year", F.col("y").cast(D).alias("youth_rate"),
                    F.col("o").cast(D).alias("total_rate"), (F.col("y") - F.col("o")).cast(D).alias("gap"),
                    round_decimal(F.try_divide(F.col("y"), F.col("o")), 2).cast(D).alias("ratio"))


def youth_share_trend(spark: SparkSession, data_dir: str, youth: str = "15-24", overall: str = "total") -> DataFrame:
    """Per area, the least-squares trend of the youth-to-all-ages unemployment
    ratio over its years: years used, first and last year, slope (ratio per
    year) and intercept, and whether the youth rate pulls away (slope > 0).
    Years whose all-ages rate is zero carry no ratio and are left out; an area
    with fewer than two such years has a null slope.

    Both aggregations combine map-side, so an area holding most rows is
    reduced per partition before it is shuffled."""
    g = youth_gap(spark, data_dir, youth, overall).select(
        "country_code", "country_name", "year", F.col("youth_rate"), F.col("total_rate"))
    ratio = F.try_divide(F.col("youth_rate"), F.col("total_rate"))
    g = g.withColumn("r", F.when(F.col("total_rate") != 0, ratio)).where(F.col("r").isNotNull())
    x = F.col("year").cast(D)
    fit = g.groupBy("country_code", "country_name").agg(
        F.count(F.lit(1)).alias("n_years"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.regr_slope("r", x).alias("slope"), F.regr_intercept("r", x).alias("intercept"))
    return fit.select("country_code", "country_name", "n_years", "first_year", "last_year", "slope", "intercept",
                      (F.col("slope") > 0).alias("pulling_away"))


def employment_concentration(spark: SparkSession, data_dir: str, total: str = TOTAL) -> DataFrame:
    """Concentration of each area's employment across industries per year:
    industries with a count, total employed, the Herfindahl index (sum of
    squared industry shares, 1 = a single industry) and its inverse, the
    effective number of industries. The total row and null counts are left
    out; an area-year whose counts sum to zero has null index values.

    One map-side-combined aggregation per area and year: shares are never
    materialised, since the index is sum(c^2) / sum(c)^2."""
    f = industry_star(Tables(spark, data_dir), "employment", measures=["employment_count"]).where(
        (F.col("industry") != F.lit(total)) & F.col("employment_count").isNotNull())
    c = F.col("employment_count").cast(D)
    g = f.groupBy("country_code", "country_name", "year").agg(
        F.count(F.lit(1)).alias("n_industries"), F.sum("employment_count").alias("total_employment"),
        F.sum(c * c).alias("_sq"), F.sum(c).alias("_s"))
    hhi = F.try_divide(F.col("_sq"), F.col("_s") * F.col("_s"))
    g = g.withColumn("hhi", F.when(F.col("_s") != 0, hhi))
    return g.select("country_code", "country_name", "year", "n_industries", "total_employment", "hhi",
                    F.try_divide(F.lit(1.0), F.col("hhi")).alias("effective_industries"))


def wage_dispersion(spark: SparkSession, data_dir: str, industry: str = FOCAL) -> DataFrame:
    """Spread of the focal-industry PPP wage across areas per year: number of
    areas, exact interpolated quartiles, the interquartile range and its ratio
    to the median, showing whether areas converge or diverge over time."""
    f = industry_star(Tables(spark, data_dir), "wage", industry, measures=["wage_annual_usd_ppp"]).select("year", "wage_annual_usd_ppp")
    q = exact_quantiles(f, ["year"], "wage_annual_usd_ppp", [0.25, 0.5, 0.75])
    wide = q.groupBy("year").pivot("q", [0.25, 0.5, 0.75]).agg(F.first("quantile"))
    wide = wide.select("year", F.col("`0.25`").alias("p25"), F.col("`0.5`").alias("median"), F.col("`0.75`").alias("p75"))
    n = f.where(F.col("wage_annual_usd_ppp").isNotNull()).groupBy("year").agg(F.count(F.lit(1)).alias("n_areas"))
    out = n.join(wide, "year", "inner")
    iqr = F.col("p75") - F.col("p25")
    return out.select("year", "n_areas", "p25", "median", "p75", iqr.alias("iqr"),
                      F.try_divide(iqr, F.col("median")).alias("iqr_to_median"))
