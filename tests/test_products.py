"""Product mix per persona on a hand-built ledger, against a brute-force count."""

from collections import defaultdict
from datetime import datetime
from decimal import Decimal

from rfmlens.config import REFERENCE_WINDOW
from rfmlens.operators.segments import scoring_lines
from rfmlens.plans.detail import persona_detail_of
from rfmlens.plans.products import product_persona_mix_of

from test_scoring import LINE_DDL, RULES, RULES_DDL


def test_product_mix_matches_brute_force(spark):
    d = datetime
    lines = []
    # A hot customer holding most lines, in two countries, with repeated lines.
    for i in range(60):
        lines.append((f"{100 + i % 7}", "A", "X", 1 + i % 3, d(2011, 3, 1 + i % 20, 9, 0), Decimal("1.25"), 20000, "UK"))
    lines.append(("200", "A", "X", 1, d(2011, 3, 1, 9, 0), Decimal("1.25"), 20000, "UK"))
    lines.append(("200", "A", "X", 1, d(2011, 3, 1, 9, 0), Decimal("1.25"), 20000, "UK"))
    lines.append(("201", "B", "Y", 2, d(2011, 4, 1, 9, 0), Decimal("2.50"), 20000, "EIRE"))
    lines += [
        ("300", None, None, 5, d(2011, 5, 1, 10, 0), Decimal("0.50"), 7, None),  # no stock code, NULL country
        ("301", "B", "Y", 1, d(2011, 6, 1, 10, 0), None, 7, None),  # no price: no value, still a line
        ("302", "A", "X", 3, d(2011, 7, 1, 10, 0), Decimal("4"), 8, "France"),
        ("C303", "A", "X", -1, d(2011, 7, 2, 10, 0), Decimal("4"), 8, "France"),  # a return
        ("304", "A", "X", -10, d(2011, 7, 2, 10, 0), Decimal("4"), 9, "France"),  # negative spend: not scored
        ("305", "A", "X", 1, d(2011, 7, 2, 10, 0), Decimal("4"), None, "France"),  # guest sale
        ("306", "A", "X", 1, d(2009, 7, 2, 10, 0), Decimal("4"), 8, "France"),  # before the window
    ]
    df = spark.createDataFrame(lines, LINE_DDL)
    rules = spark.createDataFrame(RULES, RULES_DDL)
    detail = persona_detail_of(df, rules)
    persona = {(r["customer_id"], r["country"]): r["customer_persona"] for r in detail.collect()}
    got = {
        (r["stock_code"], r["customer_persona"]): (r["segments"], r["lines"], r["units"], r["net_value"])
        for r in product_persona_mix_of(scoring_lines(df, REFERENCE_WINDOW), detail).collect()
    }

    start, end = d(2010, 12, 1), d(2011, 12, 2)
    # Net value sums known line values only; a group with none has no value (NULL), like a SQL sum.
    acc = defaultdict(lambda: [set(), 0, 0, None])
    for inv, code, _, qty, ts, price, cust, country in lines:
        if cust is None or not (start <= ts <= end) or (cust, country) not in persona:
            continue
        a = acc[(code, persona[(cust, country)])]
        a[0].add((cust, country))
        a[1] += 1
        a[2] += qty
        if price is not None:
            a[3] = (a[3] or Decimal(0)) + qty * price
    want = {k: (len(v[0]), v[1], v[2], v[3]) for k, v in acc.items()}
    assert got == want
    assert (9, "France") not in persona
