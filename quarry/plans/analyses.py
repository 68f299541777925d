"""End-to-end analyses composed from the operators. Each returns a long report table
``(section, group_key, metric, value)`` so that results of different shapes (frequency
tables, grouped means, correlations, densities) can be stored and compared uniformly.

Input shapes are documented per function; column names are parameters where they vary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import calendar_fields, clean_numeric_text, compose_key, range_label_to_number, slice_field, count_non_ascii, first_year, split_comma_list
from quarry.operators.aggregates import central_tendency, correlations, describe_numeric, histogram, kernel_density, major_group_means
from quarry.operators.cleaning import (
    any_flag,
    bucketize,
    checkbox_to_bool,
    drop_sparse_columns,
    drop_where,
    impute_mean,
    recode,
    standardize_names,
    trim_outliers,
)
from quarry.operators.relational import merge_on_key, union_sources
from quarry.operators.windows import keep_best_per_key

REPORT_COLUMNS = ["section", "group_key", "metric", "value"]


def _report(df: DataFrame, section: str, group: Column, metrics: dict[str, Column]) -> DataFrame:
    """Unpivot named metric columns of ``df`` into report rows."""
    rows = F.explode(F.array(*[F.struct(F.lit(name).alias("metric"), expr.cast("double").alias("value")) for name, expr in metrics.items()]))
    return df.select(F.lit(section).alias("section"), group.cast("string").alias("group_key"), rows.alias("_m")).select(
        "section", "group_key", "_m.metric", "_m.value"
    )


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _shares(df: DataFrame, key: Column, section: str) -> DataFrame:
    counts = df.groupBy(key.alias("_k")).agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    return _report(counts, section, F.col("_k"), {"n": F.col("n"), "share": F.col("n") / total})


# ---------------------------------------------------------------- traffic


def traffic_indicators(readings: DataFrame, ts: str = "date_time", volume: str = "traffic_volume", weather: Sequence[str] = ("weather_main", "weather_description"), numeric: Sequence[str] = ("temp", "rain_1h", "snow_1h", "clouds_all")) -> DataFrame:
    """Hourly traffic readings: day and night distributions of volume, daytime mean volume by
    month, weekday, hour and weekend, and weather, and volume's correlation with weather numbers.

    The grouped means are one ``groupingSets`` pass over the daytime rows.
    """
    cal = calendar_fields(ts)
    df = readings.select("*", cal["month"].alias("month"), cal["weekday"].alias("weekday"), cal["hour"].alias("hour"), cal["is_weekend"].alias("is_weekend"), cal["is_daytime"].alias("is_daytime"))
    df = df.withColumn("period", F.when(F.col("is_daytime"), F.lit("day")).otherwise(F.lit("night")))
    desc = describe_numeric(df.filter(F.col("is_daytime").isNotNull()), [volume], "period")
    parts = [_report(desc, "distribution", F.col("period"), {m: F.col(m) for m in ("count", "mean", "std", "min", "q25", "q50", "q75", "max")})]
    hist = histogram(df.filter(F.col("is_daytime").isNotNull()), volume, 10, "period")
    parts.append(_report(hist, "histogram", F.concat_ws(":", "period", "bin"), {"lower": F.col("lower"), "n": F.col("n")}))
    day = df.filter(F.col("is_daytime"))
    sets = [["month"], ["weekday"], ["hour", "is_weekend"], *[[w] for w in weather]]
    cols = sorted({c for st in sets for c in st})
    means = day.groupingSets(sets, *cols).agg(F.avg(volume).alias("mean_volume"), F.grouping_id().alias("_gid"))
    for st in sets:
        gid = sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in st)
        part = means.filter(F.col("_gid") == gid)
        group = F.concat_ws(":", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in st])
        parts.append(_report(part, "daytime_mean_by_" + "_".join(st), group, {"mean_volume": F.col("mean_volume")}))
    corr = correlations(df, list(numeric), volume)
    parts.append(_report(corr, "correlation", F.col("col_x"), {"r": F.col("r")}))
    return _union(parts)


# ---------------------------------------------------------------- ratings


def rating_shift(ratings: DataFrame, rating: str, cohort: str, before, after) -> DataFrame:
    """Compare two cohorts of ratings: frequency shares, kernel density, mean, median and mode."""
    df = ratings.filter(F.col(cohort).isin(before, after))
    counts = df.groupBy(cohort, rating).agg(F.count(F.lit(1)).alias("n"))
    totals = df.groupBy(cohort).agg(F.count(F.lit(1)).alias("_t"))
    freq = counts.join(totals, cohort).withColumn("share", F.col("n") / F.col("_t"))
    parts = [_report(freq, "frequency", F.concat_ws(":", F.col(cohort).cast("string"), F.col(rating).cast("string")), {"n": F.col("n"), "share": F.col("share")})]
    dens = kernel_density(df, rating, cohort, points=100)
    parts.append(_report(dens, "density", F.concat_ws(":", F.col(cohort).cast("string"), F.col("point").cast("string")), {"x": F.col("x"), "density": F.col("density")}))
    ct = central_tendency(df, rating, cohort)
    parts.append(_report(ct, "central_tendency", F.col(cohort), {"mean": F.col("mean"), "median": F.col("median"), "mode": F.col("mode")}))
    return _union(parts)


# ---------------------------------------------------------------- used-car listings


def listing_brand_summary(listings: DataFrame, price_bounds=(1, 351000), year_bounds=(1900, 2016), min_share: float = 0.05) -> DataFrame:
    """Clean listings (snake-case names, numbers from price and odometer text), trim
    implausible prices and years, then report crawl-date shares and the mean price and
    mileage (truncated) of brands holding more than ``min_share`` of listings."""
    df = standardize_names(listings)
    df = df.withColumn("price", clean_numeric_text("price", ("$", ","))).withColumn("odometer_km", clean_numeric_text("odometer", (",", "km")))
    df = trim_outliers(df, {"price": price_bounds, "registration_year": year_bounds})
    parts = [_shares(df, F.substring(F.col("date_crawled").cast("string"), 1, 10), "date_crawled_share")]
    major = major_group_means(df, "brand", ["price", "odometer_km"], min_share)
    parts.append(_report(major, "major_brand", F.col("brand"), {"share": F.col("share"), "mean_price": F.col("mean_price"), "mean_odometer_km": F.col("mean_odometer_km")}))
    return _union(parts)


# ---------------------------------------------------------------- app stores


def app_market_profile(apps: DataFrame, large_installs: float = 100_000_000) -> DataFrame:
    """Apps of several stores (``store, name, category, reviews, installs, price``):
    keep the most-reviewed row per store and name, mostly-ASCII names and free apps; report
    category shares, mean installs per category with and without the largest apps, and
    the number of apps per install band."""
    best = keep_best_per_key(apps, ["store", "name"], [("reviews", False), ("category", True)])
    ascii_ok = best.filter(count_non_ascii("name") <= 3)
    free = ascii_ok.withColumn("_price", clean_numeric_text("price", ("$",))).filter(F.col("_price") == 0)
    free = free.withColumn("_installs", clean_numeric_text("installs", (",", "+")))
    parts = [_shares(free, F.concat_ws(":", "store", "category"), "category_share")]
    by_cat = free.groupBy("store", "category").agg(F.avg("_installs").alias("mean_installs"), F.avg(F.when(F.col("_installs") < large_installs, F.col("_installs"))).alias("mean_installs_without_largest"))
    parts.append(_report(by_cat, "installs_by_category", F.concat_ws(":", "store", "category"), {"mean_installs": F.col("mean_installs"), "mean_installs_without_largest": F.col("mean_installs_without_largest")}))
    parts.append(_shares(free, F.concat_ws(":", "store", "installs"), "install_band"))
    return _union(parts)


# ---------------------------------------------------------------- advertising survey


def ad_market_ranking(survey: DataFrame, wanted_roles: str = "Web Developer|Mobile Developer", max_spend: float = 10000, non_bootcamp_cap: float = 1000) -> DataFrame:
    """Respondents interested in the wanted roles: every country ranked by respondents, with
    its share and mean monthly learning spend after removing spend outliers."""
    df = survey.withColumn("_roles", split_comma_list("job_role_interest"))
    df = df.filter(F.col("job_role_interest").rlike(wanted_roles))
    months = F.when(F.col("months_programming") == 0, F.lit(1)).otherwise(F.col("months_programming"))
    df = df.withColumn("money_per_month", F.try_divide(F.col("money_for_learning"), months))
    df = df.filter(F.col("money_per_month").isNotNull() & F.col("country").isNotNull())
    df = trim_outliers(df, {"money_per_month": (None, max_spend - 1e-9)}, inclusive=True)
    df = drop_where(df, (F.col("attended_bootcamp") == 0) & (F.col("money_per_month") > non_bootcamp_cap))
    per_country = df.groupBy("country").agg(F.count(F.lit(1)).alias("n"), F.avg("money_per_month").alias("mean_spend"))
    total = per_country.select(F.sum("n")).scalar()
    # One row per country: ranking them all is a small window.
    ranked = per_country.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), F.asc("country"))))
    return _report(
        ranked,
        "country",
        F.col("country"),
        {"rank": F.col("rank"), "respondent_share": F.col("n") / total, "mean_monthly_spend": F.col("mean_spend")},
    )


# ---------------------------------------------------------------- schools


def school_score_drivers(schools: DataFrame, scores: DataFrame, survey: DataFrame, key_parts: Sequence[tuple[str, int]], score_cols: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Build a zero-padded school key, merge scores and survey answers onto the schools,
    impute means, then correlate every measure with the total score and average it by
    borough (the key's third character)."""
    schools = schools.withColumn("school_key", compose_key(key_parts))
    total = sum((F.col(c) for c in score_cols[1:]), F.col(score_cols[0]))
    scores = scores.withColumn("total_score", total)
    merged = merge_on_key(schools, scores, "school_key", "left")
    merged = merge_on_key(merged, survey, "school_key", "left")
    filled = impute_mean(merged, [*measures, "total_score"])
    parts = [_report(correlations(filled, list(measures), "total_score"), "correlation_with_total", F.col("col_x"), {"r": F.col("r")})]
    borough = filled.withColumn("borough", slice_field("school_key", 2, 3)).groupBy("borough").agg(*[F.avg(m).alias(m) for m in [*measures, "total_score"]])
    parts.append(_report(borough, "borough_mean", F.col("borough"), {m: F.col(m) for m in [*measures, "total_score"]}))
    return _union(parts)


# ---------------------------------------------------------------- exit surveys

# Service-length labels of the second survey and the number of years each stands for.
SERVICE_LABELS = {"Less than 1 year": 1, "1-2": 2, "3-4": 4, "5-6": 5, "7-10": 9, "11-20": 12, "More than 20 years": 20}
TENURE_BANDS = [(None, 2.999, "New"), (3, 6, "Experienced"), (7, 10, "Established"), (11, None, "Veteran")]


def exit_survey_dissatisfaction(first: DataFrame, second: DataFrame, first_factors: Sequence[str], second_factors: Sequence[str], min_non_null: int = 10) -> DataFrame:
    """Harmonize two exit surveys (``id, separationtype, cease_date, institute_service`` plus
    their own dissatisfaction answers), keep resignations, flag any dissatisfaction, and
    report the dissatisfied share per tenure band."""
    def prep(df: DataFrame, factors, name: str) -> DataFrame:
        df = standardize_names(df, style="lower_strip")
        df = df.filter(F.col("separationtype").startswith("Resignation"))
        df = df.withColumn("cease_year", first_year("cease_date"))
        df = df.withColumn("dissatisfied", any_flag(factors))
        return df.select("id", "cease_year", "institute_service", "dissatisfied").withColumn("survey", F.lit(name))

    both = union_sources([(prep(first, first_factors, "first"), "first"), (prep(second, second_factors, "second"), "second")], "source")
    both = drop_sparse_columns(both, min_non_null)
    years = range_label_to_number("institute_service", SERVICE_LABELS)
    banded = both.withColumn("service_years", years).withColumn("band", bucketize("service_years", TENURE_BANDS))
    rate = banded.filter(F.col("band").isNotNull()).groupBy("band").agg(F.avg(F.col("dissatisfied").cast("int")).alias("dissatisfied_share"), F.count(F.lit(1)).alias("n"))
    return _report(rate, "dissatisfied_by_tenure", F.col("band"), {"dissatisfied_share": F.col("dissatisfied_share"), "n": F.col("n")})


# ---------------------------------------------------------------- film survey

YES_NO = {"Yes": True, "No": False}


def survey_preferences(survey: DataFrame, films: Sequence[str], segment: str = "gender") -> DataFrame:
    """Film survey: yes/no answers recoded, seen-film checkboxes to booleans, rank answers
    as numbers; mean rank and viewer count per film, overall and per segment, among
    respondents who have seen at least one film."""
    df = survey.withColumn("seen_any", recode("seen_any_film", YES_NO))
    for i, film in enumerate(films, start=1):
        df = df.withColumn(f"seen_{i}", checkbox_to_bool(f"seen_{i}", [film])).withColumn(f"ranking_{i}", F.col(f"ranking_{i}").try_cast("double"))
    df = df.filter(F.col("seen_any"))
    means = [f"ranking_{i}" for i in range(1, len(films) + 1)]
    seen = [f"seen_{i}" for i in range(1, len(films) + 1)]
    from quarry.operators.aggregates import summarize_items

    overall = summarize_items(df, means, seen)
    parts = [_report(overall, "overall", F.col("item"), {"mean_rank": F.col("mean_rank"), "viewers": F.col("viewers")})]
    by_seg = summarize_items(df.filter(F.col(segment).isNotNull()), means, seen, segment)
    parts.append(_report(by_seg, "by_" + segment, F.concat_ws(":", F.col(segment), F.col("item").cast("string")), {"mean_rank": F.col("mean_rank"), "viewers": F.col("viewers")}))
    return _union(parts)
