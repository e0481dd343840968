"""Find personal data in whole texts: patterns propose spans, checksums confirm them, context adjusts the score.

Everything is built from Spark's own string and array functions, so it runs
inside the scan stage. A span's position comes from cutting the text at the
pattern: the pieces between the matches give the offsets and the words around
each match in one pass over the text.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters before and after a span in which context words count.
CONTEXT = 48
BLOCK = 256


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Luhn check of a string of at most 20 digits: from the right, every second digit is doubled."""
    padded = F.lpad(digits, 20, "0")

    def add(total: Column, i: Column) -> Column:
        d = F.ascii(F.substring(padded, i, F.lit(1))) - 48
        twice = d * 2 - F.when(d > 4, 9).otherwise(0)
        return total + F.when(i % 2 == 1, twice).otherwise(d)

    return F.aggregate(F.sequence(F.lit(1), F.lit(20)), F.lit(0), add) % 10 == 0


def passes_mod97(value: Column) -> Column:
    """Account number check: country and check digits moved to the end, letters as 10 to 35, remainder 1."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def add(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code >= 65, rest * 100 + code - 55).otherwise(rest * 10 + code - 48) % 97

    return F.aggregate(F.filter(F.split(turned, ""), lambda c: c != ""), F.lit(0), add) == 1


@dataclass(frozen=True)
class Detector:
    """One kind of personal data.

    ``pattern`` must cost linear time: quantifiers don't give back what they took, and a
    match starts only where a run of its characters starts or the last match ended.
    """

    kind: str
    pattern: str
    marker: str  # every text with a match also matches this cheap test
    confirm: Callable[[Column], Column]
    score: float
    context: str


LOCAL = "A-Za-z0-9._%+-"

BASE_DETECTORS = (
    Detector(
        "email", rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
        lambda v: F.lit(True), 0.9, r"(?i)\b(e-?mail|mail|contact|write to)\b",
    ),
    Detector(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "[0-9]",
        lambda v: v.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?:\.|\z)){4}\z"), 0.7, r"(?i)\b(ip|host|server|address|login)\b",
    ),
    Detector(
        "card", r"[0-9](?:[ -]?[0-9])++", "[0-9]",
        lambda v: F.when(F.length(_digits(v)).between(14, 19), passes_luhn(_digits(v))).otherwise(False), 0.8, r"(?i)\b(card|visa|credit|debit|payment|amex)\b",
    ),
    Detector(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+",
        lambda v: F.length(_digits(v)).between(10, 15), 0.8, r"(?i)\b(phone|call|tel|mobile|fax)\b",
    ),
)
# Characters of an account number by country. Without them, a capital word after a number could be taken for its last group.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def account_pattern() -> str:
    """Account numbers of their country's length, or else of any length, in groups of four."""
    known = []
    for length, countries in ACCOUNT_LENGTHS.items():
        groups, rest = divmod(length - 4, 4)
        known.append(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{groups}}}" + (rf" ?[A-Z0-9]{{{rest}}}" if rest else ""))
    every = [*known, "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"]
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(every)})(?![A-Za-z0-9])"


ADDED_DETECTORS = (
    Detector(
        "iban", account_pattern(), "[A-Z][0-9]",
        passes_mod97, 0.9, r"(?i)\b(iban|account|bank|konto|compte|cuenta)\b",
    ),
)
SPAN = "array<struct<start: bigint, rank: int, end: bigint, kind: string, score: double>>"


def running_totals(values: Column) -> Column:
    """Sum of each element and all before it, in blocks so that long arrays stay near linear."""
    count = F.ceil(F.size(values) / BLOCK).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), F.greatest(count - 1, F.lit(0))), lambda b: F.slice(values, b * BLOCK + 1, F.lit(BLOCK)))
    total = lambda xs: F.aggregate(xs, F.lit(0).cast("long"), lambda a, x: a + x)
    within = lambda block: F.transform(block, lambda x, i: total(F.slice(block, F.lit(1), i + 1)))
    sums = F.transform(blocks, total)
    return F.flatten(F.transform(blocks, lambda block, b: F.transform(within(block), lambda x: x + total(F.slice(sums, F.lit(1), b)))))


def spans_of(text: Column, detector: Detector, rank: int) -> Column:
    """Confirmed spans of one kind; offsets count code points, the end is exclusive."""
    matches = F.regexp_extract_all(text, F.lit(detector.pattern), F.lit(0))
    gaps = F.split(text, detector.pattern, -1)

    def build(found: Column) -> Column:
        # found: the matches, the gaps around them, and where each match ends
        def span(value: Column, i: Column) -> Column:
            end = found["ends"][i]
            around = F.concat(F.right(found["gaps"][i], F.lit(CONTEXT)), F.lit("\n"), F.left(found["gaps"][i + 1], F.lit(CONTEXT)))
            score = detector.score + F.when(around.rlike(detector.context), 0.1).otherwise(0.0)
            ok = F.coalesce(detector.confirm(value), F.lit(False))
            return F.when(ok, F.struct((end - F.length(value)).alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(detector.kind).alias("kind"), score.alias("score")))

        return F.filter(F.transform(found["matches"], span), lambda s: s.isNotNull())

    cut = F.struct(matches.alias("matches"), gaps.alias("gaps"))
    measured = F.transform(F.array(cut), lambda c: F.struct(
        c["matches"].alias("matches"), c["gaps"].alias("gaps"),
        running_totals(F.transform(c["matches"], lambda m, i: (F.length(m) + F.length(c["gaps"][i])).cast("long"))).alias("ends"),
    ))
    found = F.flatten(F.transform(F.filter(measured, lambda c: F.size(c["matches"]) > 0), build))
    return F.when(text.rlike(detector.marker), found).otherwise(F.array()).cast(SPAN)


def with_personal_data(docs: DataFrame, text: str = "text", out: str = "personal_data", detectors: tuple[Detector, ...] = BASE_DETECTORS + ADDED_DETECTORS) -> DataFrame:
    """Add the spans of personal data in each whole text, ordered by start and then by kind as listed.

    Each span has start, end, kind and a score from 0 to 1. Spans of different
    kinds may overlap. A null or empty text has none. A column named ``out`` is
    replaced, all others pass through.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    spans = F.concat(*[spans_of(whole, d, rank) for rank, d in enumerate(detectors)])
    return docs.withColumn(out, F.array_sort(spans))
