"""Grouping spelling variants of company names."""

from tidyframe.plans.aliases import resolve_aliases


def test_variants_share_a_group(spark):
    names = ["Acme", "ACME", "Acme Inc.", "acme, inc", "Ácme", "Acme", "Beta Labs", "Beta-Labs", "Gamma", None, ""]
    df = spark.createDataFrame([(n,) for n in names], "company string")
    got = {r.company: r for r in resolve_aliases(df).collect()}
    assert set(got) == {"Acme", "ACME", "Acme Inc.", "acme, inc", "Ácme", "Beta Labs", "Beta-Labs", "Gamma"}
    assert {got[n].canonical_company for n in ["Acme", "ACME", "Acme Inc.", "acme, inc", "Ácme"]} == {"Acme"}
    assert got["Acme"].variants == 5 and got["Acme"].group_rows == 6
    assert got["Beta-Labs"].canonical_company == "Beta Labs"
    assert got["Gamma"].variants == 1


def test_names_in_any_script_stay_apart(spark):
    names = ["東京電力", "华为", "Яндекс", "Газпром", "!!!", "???", "Łódź", "lodz", "Işık", "ISIK", "É́clair", "eclair"]
    df = spark.createDataFrame([(n,) for n in names], "company string")
    groups = {}
    for row in resolve_aliases(df).collect():
        groups.setdefault(row.alias_key, set()).add(row.company)
    shared = sorted(sorted(g) for g in groups.values() if len(g) > 1)
    assert shared == sorted(map(sorted, [{"Łódź", "lodz"}, {"Işık", "ISIK"}, {"É́clair", "eclair"}]))
