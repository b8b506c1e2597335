"""Predict an industry for reports that cleaning would drop for lack of one.

After the industry fill, a report whose company never names an industry
keeps a NULL industry and the cleaning job drops it.  This job learns, from
every standardised report that has an industry (labels first mapped to their
canonical spelling through the alias table), how office location, country,
funding stage and the size bands of the layoff and of the money raised go
with industries, and predicts the most likely canonical industry for the
reports left without one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyframe.operators import classify, cleaning
from tidyframe.plans.clean import standardize
from tidyframe.schemas import CLEAN_SCHEMA
from tidyframe.sources.tables import read_aliases, read_reports
from tidyframe.workspace import shared_root

# Features the industry is predicted from; the bands are log2 size classes.
FEATURES = ["location", "country", "stage", "size_band", "funds_band"]


def _log2_band(c: str) -> F.Column:
    return F.floor(F.log2(F.col(c).cast("double") + 1)).cast("int")


def with_features(df: DataFrame) -> DataFrame:
    """Add the banded numeric features."""
    return df.withColumns(
        {"size_band": _log2_band("total_laid_off"), "funds_band": _log2_band("funds_raised_millions")}
    )


def labelled_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Standardised reports with canonical industry labels and features."""
    standardized = standardize(read_reports(spark, folder))
    canonical = cleaning.canonicalize_by_table(standardized, "industry", read_aliases(spark, folder))
    return with_features(canonical)


def predict_missing_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Standardised reports without an industry, each with ``predicted_industry``."""
    shared_root(spark)
    # Read twice (training and scoring): materialise once in the shared folder.
    reports = labelled_reports(spark, folder).checkpoint()
    model = classify.fit(reports, "industry", FEATURES)
    missing = reports.where(F.col("industry").isNull())
    scored = classify.predict(model, missing, "predicted_industry")
    return scored.select(*CLEAN_SCHEMA.fieldNames(), "predicted_industry")


def industry_prediction_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy of the industry prediction against always guessing the commonest industry."""
    shared_root(spark)
    reports = labelled_reports(spark, folder).checkpoint()
    return classify.holdout_accuracy(reports, "industry", FEATURES)
