"""Household survey records: codebook slicing, value labels and the
survey-weighted median real wage.

The records are fixed-width lines of 38 characters; the layout and the
value labels below follow the survey's codebook.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.fixed_width import slice_fields
from ..sources.store import materialize

# Codebook layout: variable, first and last character (1-based), type.
CODEBOOK_LAYOUT = (
    ("year", 1, 4, "int"),
    ("gq", 5, 5, "int"),
    ("cpi99", 6, 9, "int"),
    ("asecwt", 10, 19, "bigint"),
    ("age", 20, 21, "int"),
    ("sex", 22, 22, "int"),
    ("labforce", 23, 23, "int"),
    ("educ", 24, 26, "int"),
    ("wkswork1", 27, 28, "int"),
    ("uhrsworkly", 29, 31, "int"),
    ("incwage", 32, 38, "bigint"),
)

# Codebook value labels; codes listed with None are not-in-universe or missing.
SEX_LABELS = {1: "Male", 2: "Female", 9: None}
LABFORCE_LABELS = {0: None, 1: "No, not in the labor force", 2: "Yes, in the labor force"}
GQ_LABELS = {0: None, 1: "Households", 2: "Group Quarters"}
# Missing-value codes of numeric variables.
EDUC_MISSING = (0, 1, 999)
UHRSWORKLY_MISSING = (999,)
INCWAGE_MISSING = (9999998, 9999999)


def survey_fixed_width_frame(lines: DataFrame) -> DataFrame:
    """Typed survey fields from (line_no, line) records."""
    return slice_fields(lines, CODEBOOK_LAYOUT)


def _label(code: str, labels: dict[int, str | None]) -> F.Column:
    m = F.create_map(*[x for k, v in labels.items() if v is not None for x in (F.lit(k), F.lit(v))])
    return F.element_at(m, F.col(code))


def _null_codes(code: str, missing) -> F.Column:
    return F.when(~F.col(code).isin(*missing), F.col(code))


def survey_decode_labels_frame(records: DataFrame) -> DataFrame:
    """Labels for coded fields; not-in-universe and missing codes become null."""
    return records.select(
        "line_no", _label("sex", SEX_LABELS).alias("sex_label"),
        _label("labforce", LABFORCE_LABELS).alias("labforce_label"), _label("gq", GQ_LABELS).alias("gq_label"),
        _null_codes("educ", EDUC_MISSING).alias("educ"),
        _null_codes("uhrsworkly", UHRSWORKLY_MISSING).alias("uhrsworkly"),
        _null_codes("incwage", INCWAGE_MISSING).alias("incwage"))


def weighted_median(values: DataFrame, by: str, value: str, weight: str) -> DataFrame:
    """(by, median): the smallest value at which the cumulative weight reaches half of its group's total.

    Weights are first summed in ranges of values a thousandth apart.  That
    finds the range that holds the median, and only its values are then
    ordered, so no task holds a whole group.  Values must be above 0.
    """
    cell = F.floor(F.log(value) * 1000)
    per_value = values.groupBy(by, value).agg(F.sum(weight).alias("_w")).withColumn("_cell", cell)
    ordered = lambda w: w.rowsBetween(Window.unboundedPreceding, 0)
    cells = per_value.groupBy(by, "_cell").agg(F.sum("_w").alias("_cw")).withColumns({
        "_upto": F.sum("_cw").over(ordered(Window.partitionBy(by).orderBy("_cell"))), "_total": F.sum("_cw").over(Window.partitionBy(by))})
    half = (cells.where((F.col("_upto") * 2 >= F.col("_total")) & ((F.col("_upto") - F.col("_cw")) * 2 < F.col("_total")))
            .select(by, "_cell", "_total", (F.col("_upto") - F.col("_cw")).alias("_below")))
    upto = F.col("_below") + F.sum("_w").over(ordered(Window.partitionBy(by).orderBy(value)))
    return (per_value.join(half, [by, "_cell"]).withColumn("_upto", upto).where(F.col("_upto") * 2 >= F.col("_total"))
            .groupBy(by).agg(F.min(value).alias("median")))


def survey_wage_growth_frame(records: DataFrame, decoded: DataFrame) -> DataFrame:
    """Survey-weighted median real hourly wage per year and its yearly growth.

    The wages are written once, as the median reads them several times.
    """
    r = records.select("line_no", "year", "wkswork1", "asecwt", "cpi99").join(
        decoded.select("line_no", "incwage", "uhrsworkly"), "line_no")
    workers = r.where((F.col("incwage") > 0) & (F.col("wkswork1") > 0) & (F.col("uhrsworkly") > 0)
                      & (F.col("asecwt") > 0) & (F.col("cpi99") > 0))
    wage = F.col("incwage") / (F.col("wkswork1") * F.col("uhrsworkly")) * F.col("cpi99")
    workers = materialize(workers.select("year", wage.alias("wage"), "asecwt"), "wages")
    med = (weighted_median(workers, "year", "wage", "asecwt").withColumnRenamed("median", "median_wage")
           .join(workers.groupBy("year").agg(F.count(F.lit(1)).alias("n_workers")), "year"))
    years = Window.orderBy("year")  # one row per year
    prev = F.when(F.lag("year").over(years) == F.col("year") - 1, F.lag("median_wage").over(years))
    return med.select("year", "n_workers", "median_wage", (F.try_divide(F.col("median_wage"), prev) - 1.0).alias("growth"))
