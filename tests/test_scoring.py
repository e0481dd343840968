"""Scores, codes and personas on hand-built segments and rule tables."""

from datetime import datetime
from decimal import Decimal

import pytest

from rfmlens.operators import personas as P
from rfmlens.operators.scoring import score_segments
from rfmlens.plans.detail import persona_detail_of

RULES = [
    (1, "Champions", ["444"], False),
    (2, "Loyal Customers", ["441", "442", "443", "444", "431", "432", "433", "434", "341", "342", "343", "344", "332", "333", "334"], False),
    (3, "New Customers", ["411", "412", "413", "414"], False),
    (4, "Promising", ["322", "313", "314", "331", "311", "312", "224", "242", "233"], False),
    (5, "Potential Loyalists", ["244", "421", "422", "423", "424", "321", "322", "323", "324"], False),
    (6, "At Risk", ["141", "142", "143", "144", "132", "133", "134"], False),
    (7, "Needing Attention", ["212", "213", "214", "221", "222", "223", "231", "232", "234", "241", "243"], False),
    (8, "About to Sleep", ["211"], False),
    (9, "Lost", ["111"], False),
    (10, "Hibernating", ["131", "113", "122", "114"], False),
    (11, "Hibernating", None, True),
]
RULES_DDL = "rule_order int, persona string, rfm_codes array<string>, is_default boolean"


def _kept(spark, rows):
    return spark.createDataFrame(rows, "customer_id bigint, country string, recency bigint, frequency bigint, monetary decimal(38,4)")


def test_single_segment_scores_411(spark):
    out = score_segments(_kept(spark, [(1, "UK", 5, 2, Decimal("10"))])).collect()[0]
    assert (out["r_score"], out["f_score"], out["m_score"], out["rfm_score"]) == (4, 1, 1, "411")


def test_ties_score_equal_and_equal_cut_points_skip_a_score(spark):
    rows = [(i, "UK", 10, 1 if i < 6 else 3, Decimal(i)) for i in range(8)]
    got = {r["customer_id"]: r for r in score_segments(_kept(spark, rows)).collect()}
    # Frequency: p25 = p50 = 1 and p75 = 1, so nobody scores 2 or 3 and all ones score 1.
    assert {got[i]["f_score"] for i in range(6)} == {1}
    assert {got[i]["f_score"] for i in (6, 7)} == {4}
    # Equal recency everywhere: every segment sits on every cut point and scores 4.
    assert {r["r_score"] for r in got.values()} == {4}
    assert all(r["fm_score"] == (r["f_score"] + r["m_score"] + 1) // 2 for r in got.values())


def test_code_personas_first_rule_wins(spark):
    rules = spark.createDataFrame(RULES, RULES_DDL)
    codes = {r["rfm_score"]: (r["customer_persona"], r["rule_order"]) for r in P.code_personas(rules).collect()}
    assert len(codes) == 64
    assert codes["322"] == ("Promising", 4)
    assert codes["444"] == ("Champions", 1)
    assert codes["112"] == ("Hibernating", 11)
    assert codes["331"] == ("Promising", 4)
    assert codes["131"] == ("Hibernating", 10)


def test_rules_need_exactly_one_default(spark):
    two = spark.createDataFrame(RULES + [(12, "Other", None, True)], RULES_DDL)
    with pytest.raises(ValueError):
        P.code_personas(two)
    with pytest.raises(ValueError):
        P.validate_rules(spark.createDataFrame(RULES[:-1], RULES_DDL))


def test_validation_flags_invalid_and_shadowed_codes(spark):
    odd = [(1, "A", ["444", "44", "4a4", "444"], False), (2, "B", ["444", "111"], False), (3, "Z", None, True)]
    rows = {(r["rule_order"], r["rfm_code"]): r for r in P.validate_rules(spark.createDataFrame(odd, RULES_DDL)).collect()}
    assert len(rows) == 5
    assert rows[(1, "44")]["is_valid"] is False and rows[(1, "4a4")]["is_valid"] is False
    assert rows[(2, "444")]["shadowed_by"] == 1 and rows[(2, "444")]["wins"] is False
    assert rows[(1, "444")]["wins"] is True and rows[(2, "111")]["wins"] is True


LINE_DDL = (
    "invoice_no string, stock_code string, description string, quantity bigint, invoice_ts timestamp_ntz, "
    "unit_price decimal(18,4), customer_id bigint, country string"
)


def test_detail_on_a_small_ledger(spark):
    d = datetime
    lines = [
        ("1", "A", "X", 2, d(2011, 12, 1, 8, 0), Decimal("5.0025"), 1, "UK"),
        ("1", "A", "X", 2, d(2011, 12, 1, 8, 0), Decimal("5.0025"), 1, "UK"),  # repeated line counts twice
        ("2", "B", "Y", 1, d(2010, 12, 1, 0, 0), Decimal("3"), 1, "France"),  # same customer, second country
        ("C3", "B", "Y", -1, d(2011, 6, 1, 12, 0), Decimal("3"), 1, "France"),  # cancellation
        ("4", "B", "Y", 1, d(2011, 12, 2, 0, 1), Decimal("3"), 2, "UK"),  # one minute after the window
        ("5", "B", "Y", 1, d(2010, 11, 30, 23, 59), Decimal("3"), 3, "UK"),  # one minute before
        ("6", "B", "Y", 4, d(2011, 12, 2, 0, 0), Decimal("1"), 4, None),  # on the end bound, NULL country
        ("7", "B", "Y", 1, d(2011, 5, 5, 5, 5), Decimal("2"), None, "UK"),  # guest sale
        ("8", "B", "Y", -9, d(2011, 5, 5, 5, 5), Decimal("2"), 5, "UK"),  # negative spend: dropped
        (None, "B", "Y", 3, d(2011, 5, 5, 5, 5), None, 6, "UK"),  # no invoice number, no price: no spend
    ]
    df = spark.createDataFrame(lines, LINE_DDL)
    rules = spark.createDataFrame(RULES, RULES_DDL)
    rows = {(r["customer_id"], r["country"]): r for r in persona_detail_of(df, rules).collect()}
    assert set(rows) == {(1, "UK"), (1, "France"), (4, None)}
    uk = rows[(1, "UK")]
    assert uk["frequency"] == 1 and uk["monetary"] == Decimal("20.0100") and uk["recency"] == 0
    assert uk["aov"] == Decimal("20.01") and uk["quantity_per_order"] == Decimal("4.00")
    fr = rows[(1, "France")]
    assert fr["frequency"] == 2 and fr["monetary"] == Decimal("0.0000") and fr["recency"] == 183
    assert fr["cohort_month"] == d(2010, 12, 1) and fr["quantity_per_order"] == Decimal("0.00")
    assert rows[(4, None)]["recency"] == 0
    assert all(r["customer_persona"] for r in rows.values())
