"""Group company names that are spelling variants of one company.

Two names are variants when they agree after folding: lower case, accents
removed, everything but letters and digits dropped, and a trailing legal
form (Inc, Ltd, LLC, ...) removed.  Grouping on the folded key is one hash
aggregate; no pair of names is ever compared.  The canonical name of a group
is its most reported spelling (ties: the smallest text), so totals can be
merged under one name.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyframe.sources.tables import read_reports

# Latin letters that Unicode does not take apart into a plain letter and an accent.
_WHOLE_LETTERS = {"Ł": "L", "ł": "l", "Đ": "D", "đ": "d", "Ø": "O", "ø": "o", "ı": "i"}


def _plain_letters() -> dict[str, str]:
    """Accented Latin letters with the plain letters that they fold to."""
    found = dict(_WHOLE_LETTERS)
    for code in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00)):
        plain = unicodedata.normalize("NFD", chr(code))
        if len(plain) > 1 and plain[0].isascii():
            found[chr(code)] = plain[0]
    return found


PLAIN_LETTERS = _plain_letters()
# Legal forms dropped from the end of a folded name.
LEGAL_FORMS = ["inc", "incorporated", "ltd", "limited", "llc", "corp", "corporation", "co", "gmbh", "plc", "ag", "sa"]


def company_key(c) -> Column:
    """Folded form of a company name; names with equal keys are variants.

    Letters and digits of every script count.  A name without any is its own key.
    """
    c = F.col(c) if isinstance(c, str) else c
    whole = F.regexp_replace(c, r"[\x{300}-\x{36f}]+", "")
    folded = F.lower(F.translate(whole, "".join(PLAIN_LETTERS), "".join(PLAIN_LETTERS.values())))
    words = F.regexp_replace(folded, r"[^\p{L}\p{M}\p{N}]+", " ")
    legal = "|".join(LEGAL_FORMS)
    without_form = F.regexp_replace(F.trim(words), rf"(\s+({legal}))+$", "")
    key = F.regexp_replace(without_form, r"\s+", "")
    return F.when(key == "", c).otherwise(key)


def resolve_aliases(df: DataFrame, col: str = "company") -> DataFrame:
    """One row per distinct name: its group key, canonical name and group sizes."""
    names = (
        df.where(F.col(col).isNotNull() & (F.col(col) != ""))
        .groupBy(F.col(col).alias("company"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("alias_key", company_key("company"))
    )
    groups = names.groupBy(F.col("alias_key").alias("_tf_key")).agg(
        F.min(F.struct((-F.col("rows")).alias("neg_rows"), F.col("company").alias("name"))).alias("_tf_best"),
        F.count(F.lit(1)).alias("variants"),
        F.sum("rows").alias("group_rows"),
    )
    return names.join(groups, F.col("alias_key") == F.col("_tf_key")).select(
        "company",
        F.col("_tf_best.name").alias("canonical_company"),
        "alias_key",
        "variants",
        "rows",
        "group_rows",
    )


def resolve_company_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants of company names in the raw reports, grouped under one canonical name."""
    return resolve_aliases(read_reports(spark, folder))
