"""Studies of how areas fared: against areas like them, against forecasts, after a
shock, and against each other over time.

Facts count once per natural key (latest load wins). A series has one row per period
after that, so windows over an area and arrays of its periods stay small, whatever
the number of loads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.numeric import pct_change, student_t_two_sided
from strata.operators.facts import annual_rate_star, industry_star, star
from strata.operators.neighbours import nearest
from strata.operators.series import filled_forward, previous_value, series_window
from strata.sources.tables import Tables

FOCAL = "Technology"
PRE = (2015, 2019)
POST = (2020, 2022)
D = "double"


def matched_did(spark: SparkSession, data_dir: str, pre=PRE, post=POST, controls: int = 5) -> DataFrame:
    """Difference-in-differences of every area's unemployment against the `controls`
    areas whose rates moved most like its own in the `pre` years.

    Areas need a rate in each `pre` year and in one `post` year. Two areas are as far
    apart as the squared differences of their rates' changes since the first year,
    summed in whole hundredths, so that ties are exact and go by area code.
    """
    f = annual_rate_star(Tables(spark, data_dir), pre[0], post[1]).where(F.col("unemployment_rate").isNotNull())
    year, rate, years = F.col("year"), F.col("unemployment_rate"), range(pre[0], pre[1] + 1)
    areas = f.groupBy("country_code").agg(
        F.array(*[F.max(F.when(year == y, (rate * 100).cast("long"))) for y in years]).alias("rates"),
        F.avg(F.when(year.between(*post), rate.cast(D))).alias("_post"), F.avg(F.when(year.between(*pre), rate.cast(D))).alias("_pre"))
    areas = areas.where(~F.exists("rates", F.isnull) & F.col("_post").isNotNull())
    path = F.transform(F.slice("rates", 2, len(years) - 1), lambda r: r - F.get("rates", F.lit(0)))
    areas = areas.select("country_code", path.alias("at"), (F.col("_post") - F.col("_pre")).alias("change"))

    matched = nearest(areas, controls, len(years) - 1, "country_code").where(F.size("neighbours") > 0)
    pairs = matched.select("country_code", F.explode("neighbours").alias("_c")).select("country_code", F.col("_c.id").alias("_id"))
    changes = areas.select(F.col("country_code").alias("_id"), F.col("change").alias("_change"))
    control = pairs.join(changes, "_id").groupBy("country_code").agg(F.avg("_change").alias("control_change"))
    out = matched.join(control, "country_code").join(areas, "country_code")
    return out.select("country_code", F.col("neighbours.id").alias("controls"),
                      (F.element_at("neighbours", -1)["distance"] / 10_000).alias("max_distance"),
                      "change", "control_change", (F.col("change") - F.col("control_change")).alias("did"))


def forecast_backtest(spark: SparkSession, data_dir: str, industry: str = FOCAL, least: int = 5, ahead: int = 4) -> DataFrame:
    """Errors of a straight-line wage forecast by area and years ahead, beside those of
    a forecast of no change.

    At every year from the `least`-th on, a line is fitted to the wages until then and
    compared with the wages of the next `ahead` years. One ordered window holds the
    sums behind all these fits. Wages are summed in whole cents, so that the residuals
    of a perfect line are exactly zero.
    """
    f = industry_star(Tables(spark, data_dir), "wage", industry, measures=["wage_annual_usd_ppp"])
    f = f.where(F.col("wage_annual_usd_ppp").isNotNull()).select("country_code", "year", F.col("wage_annual_usd_ppp").alias("wage"))
    whole = "decimal(38,0)"
    x, y = (F.col("year") - 2000).cast("decimal(6,0)"), (F.col("wage") * 100).cast("decimal(14,0)")
    so_far = series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {"n": F.lit(1).cast("decimal(1,0)"), "sx": x, "sy": y, "sxx": x * x, "sxy": x * y, "syy": y * y}
    later = F.collect_list(F.struct("year", "wage")).over(series_window().rangeBetween(1, ahead))
    f = f.select("*", later.alias("later"), *[F.sum(v).over(so_far).cast(whole).alias(k) for k, v in sums.items()])
    f = f.where(F.col("n") >= least)

    def spread(of: str, a: str, b: str) -> Column:
        return (F.col("n") * F.col(of) - F.col(a) * F.col(b)).cast(whole)

    f = f.select("country_code", "year", "wage", "later", "n", "sx", "sy", spread("sxx", "sx", "sx").alias("xx"),
                 spread("sxy", "sx", "sy").alias("xy"), spread("syy", "sy", "sy").alias("yy"))
    residual = (F.col("yy") * F.col("xx")).cast(whole) - (F.col("xy") * F.col("xy")).cast(whole)
    n, slope = F.col("n").cast(D), F.col("xy").cast(D) / F.col("xx").cast(D)
    f = f.select("country_code", "year", F.col("wage").cast(D).alias("last"), F.explode("later").alias("_l"), slope.alias("slope"),
                 (F.col("sx").cast(D) / n).alias("mean_x"), (F.col("sy").cast(D) / n).alias("mean_y"),
                 (F.sqrt(residual.cast(D) / F.col("xx").cast(D)) / n / 100).alias("se"))
    actual = F.col("_l.wage").cast(D)
    forecast = (F.col("mean_y") + F.col("slope") * (F.col("_l.year") - 2000 - F.col("mean_x"))) / 100
    f = f.where(actual != 0).withColumn("horizon", F.col("_l.year") - F.col("year")).withColumn("error", forecast - actual)
    return f.groupBy("country_code", "horizon").agg(
        F.count(F.lit(1)).alias("n"), F.avg("error").alias("bias"),
        F.avg(F.abs("error") / F.abs(actual) * 100).alias("mape"),
        F.avg(F.abs(F.col("last") - actual) / F.abs(actual) * 100).alias("naive_mape"),
        F.avg((F.abs("error") <= 1.96 * F.col("se") + 0.01).cast(D)).alias("coverage"))


def shock_recovery(spark: SparkSession, data_dir: str, before: int = 2019, shock=POST) -> DataFrame:
    """How far each area's monthly unemployment rose above its mean of the year
    `before`, when it peaked in the `shock` years, and when it first came back.

    Rates are compared with the mean exactly, as sums. An area's months are one short
    array, which the first later month at or below the mean is looked up in.
    """
    t = Tables(spark, data_dir)
    f = t.unemployment_facts.where(F.col("month").between(1, 12) & (F.col("age_group") == "total"))
    f = star(f, "unemployment", t.countries, measures=["unemployment_rate"]).where(F.col("unemployment_rate").isNotNull())
    month, rate = F.col("year") * 12 + F.col("month") - 1, F.col("unemployment_rate")
    base = F.when(F.col("year") == before, rate)
    g = f.groupBy("country_code").agg(
        F.sum(base).alias("sum"), F.count(base).cast("decimal(5,0)").alias("n"),
        F.max(F.when(F.col("year").between(*shock), F.struct(rate.alias("rate"), (-month).alias("back")))).alias("peak"),
        F.collect_list(F.struct(month.alias("month"), rate.alias("rate"))).alias("months"))
    g = g.where((F.col("n") > 0) & F.col("peak").isNotNull()).select("*", (-F.col("peak.back")).alias("peak_at"))
    back = F.filter("months", lambda m: (m["month"] >= F.col("peak_at")) & (m["rate"] * F.col("n") <= F.col("sum")))
    g = g.withColumn("back_at", F.array_min(F.transform(back, lambda m: m["month"])))

    def first_day(m: str) -> Column:
        return F.make_date(F.floor(F.col(m) / 12).cast("int"), F.col(m) % 12 + 1, F.lit(1))

    baseline, peak = F.col("sum").cast(D) / F.col("n").cast(D), F.col("peak.rate").cast(D)
    return g.select("country_code", baseline.alias("baseline"), first_day("peak_at").alias("peak_month"), peak.alias("peak_rate"),
                    (peak - baseline).alias("rise"), first_day("back_at").alias("recovered_month"),
                    (F.col("back_at") - F.col("peak_at")).cast("int").alias("months_to_recover"))


def wage_growth(spark: SparkSession, data_dir: str, start_year: int = 2010, end_year: int = 2024, industry: str = FOCAL) -> DataFrame:
    """Yearly growth of each area's focal-industry PPP wage in percent, unrounded, from
    the row before; and the same after missing wages took the last known one."""
    f = industry_star(Tables(spark, data_dir), "wage", industry, measures=["wage_annual_usd_ppp"])
    f = f.withColumn("wage", F.col("wage_annual_usd_ppp").cast(D)).withColumn("filled", filled_forward("wage"))
    f = f.select("country_code", "country_name", "year", pct_change(F.col("wage"), previous_value("wage")).alias("growth_pct"),
                 pct_change(F.col("filled"), previous_value("filled")).alias("growth_filled_pct"))
    return f.where(F.col("year").between(start_year, end_year) & F.col("growth_filled_pct").isNotNull())


def wage_convergence(spark: SparkSession, data_dir: str, level: float = 0.05) -> DataFrame:
    """Per industry, whether areas with low wages catch up: the slope of the yearly log
    growth of PPP wages on the log of the first wage, with its standard error and
    two-sided p-value. Each area counts once, from its first to its last positive wage."""
    f = industry_star(Tables(spark, data_dir), "wage", measures=["wage_annual_usd_ppp"]).where("wage_annual_usd_ppp > 0")
    wage = F.col("wage_annual_usd_ppp").cast(D)
    spans = f.groupBy("industry_id", "industry", "country_code").agg(
        F.min("year").alias("y0"), F.max("year").alias("y1"), F.min_by(wage, "year").alias("w0"), F.max_by(wage, "year").alias("w1"))
    x, g = F.log("w0"), F.log(F.col("w1") / F.col("w0")) / (F.col("y1") - F.col("y0"))
    spans = spans.where("y1 > y0").select("industry_id", "industry", x.alias("x"), g.alias("g"))
    fit = spans.groupBy("industry_id", "industry").agg(
        F.count(F.lit(1)).alias("n_areas"), (F.min("x") < F.max("x")).alias("_x_varies"), (F.min("g") < F.max("g")).alias("_g_varies"),
        F.regr_slope("g", "x").alias("_slope"), F.regr_sxx("g", "x").alias("_xx"), F.regr_sxy("g", "x").alias("_xy"), F.regr_syy("g", "x").alias("_yy"))
    beta = F.when(F.col("_x_varies"), F.col("_slope"))
    freedom, residual = F.col("n_areas") - 2, F.col("_yy") - F.col("_slope") * F.col("_xy")
    exact = residual <= 1e-14 * F.col("_yy")  # what rounding leaves of a perfect line
    tested = F.col("_x_varies") & F.col("_g_varies") & (freedom > 0)
    error = F.when(tested, F.when(exact, 0.0).otherwise(F.sqrt(residual / freedom / F.col("_xx"))))
    fit = fit.select("*", beta.alias("beta"), error.alias("std_error"))
    p = F.when(F.col("std_error") == 0, 0.0).otherwise(student_t_two_sided(F.try_divide(F.col("beta"), F.col("std_error")), freedom.cast(D)))
    fit = fit.withColumn("p_value", p)
    return fit.select("industry_id", "industry", "n_areas", "beta", "std_error", "p_value",
                      F.when(F.col("p_value").isNotNull(), (F.col("beta") < 0) & (F.col("p_value") < level)).alias("converges"))


def recession_signals(spark: SparkSession, data_dir: str, least: str = "0.5") -> DataFrame:
    """Each area's downturns: runs of months whose three-month mean unemployment stands
    `least` points or more above its lowest value of the twelve months before.

    A month needs rates in itself and the 14 months before. Means are compared as sums
    of three rates, exactly. Windows hold one area's months.
    """
    t = Tables(spark, data_dir)
    f = t.unemployment_facts.where(F.col("month").between(1, 12) & (F.col("age_group") == "total"))
    f = star(f, "unemployment", t.countries, measures=["unemployment_rate"]).where(F.col("unemployment_rate").isNotNull())
    f = f.select("country_code", (F.col("year") * 12 + F.col("month") - 1).alias("at"), F.col("unemployment_rate").alias("rate"))
    months = series_window(period="at")
    three, year_before = months.rangeBetween(-2, 0), months.rangeBetween(-12, -1)
    f = f.withColumn("level", F.when(F.count("rate").over(three) == 3, F.sum("rate").over(three)))
    f = f.withColumn("rise", F.when(F.count("level").over(year_before) == 12, F.col("level") - F.min("level").over(year_before)))
    on = f.where(F.col("rise") >= 3 * F.lit(least).cast("decimal(5,2)"))
    # within a run of months, the month and its place among all months rise together
    runs = on.withColumn("run", F.col("at") - F.row_number().over(months)).groupBy("country_code", "run").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.max(F.struct("rise", (-F.col("at")).alias("back"))).alias("peak"))

    def first_day(at: Column) -> Column:
        return F.make_date(F.floor(at / 12).cast("int"), (at % 12 + 1).cast("int"), F.lit(1))

    return runs.select("country_code", first_day(F.col("first")).alias("start_month"), first_day(F.col("last")).alias("end_month"),
                       first_day(-F.col("peak.back")).alias("peak_month"), (F.col("peak.rise").cast(D) / 3).alias("peak_rise"))


def shift_share(spark: SparkSession, data_dir: str, start_year: int = 2010, end_year: int = 2024, total: str = "Total") -> DataFrame:
    """Each area's change in employment per industry between two years, split into the
    growth of all, the industry's growth beyond that, and what is left: the local effect.

    All sums run over the pairs of area and industry that have a count in both years.
    """
    t = Tables(spark, data_dir)
    f = t.employment_facts.where(F.col("year").isin(start_year, end_year))
    f = star(f, "employment", t.countries, t.industries, measures=["employment_count"]).where(F.col("industry") != total)

    def count_in(year: int) -> Column:
        return F.max(F.when(F.col("year") == year, F.col("employment_count")))

    pairs = f.groupBy("country_code", "industry_id", "industry").agg(count_in(start_year).alias("start_count"), count_in(end_year).alias("end_count"))
    pairs = pairs.where(F.col("start_count").isNotNull() & F.col("end_count").isNotNull())
    sums = pairs.groupBy("industry_id").agg(F.sum("start_count").alias("_si"), F.sum("end_count").alias("_ei"))
    everything = Window.partitionBy()  # one row per industry
    sums = sums.select("industry_id", "_si", "_ei", F.sum("_si").over(everything).alias("_s"), F.sum("_ei").over(everything).alias("_e"))
    start, end = F.col("start_count"), F.col("end_count")
    growth, own = (F.try_divide(F.col(e) - F.col(s), F.col(s)) for s, e in (("_s", "_e"), ("_si", "_ei")))
    effects = {"growth_effect": start * growth, "mix_effect": start * (own - growth), "local_effect": end - start * (1 + own)}
    return pairs.join(F.broadcast(sums), "industry_id").select(
        "country_code", "industry_id", "industry", "start_count", "end_count", *(F.round(v, 2).alias(n) for n, v in effects.items()))
