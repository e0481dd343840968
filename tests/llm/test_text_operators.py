"""Each text operator against a brute-force version, on small rows that include odd ones."""

import hashlib
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from rfmlens.llm.components import component_of
from rfmlens.llm.exact_copies import chunk_identifier, exact_groups, keep_one_per_text
from rfmlens.llm.mixture import with_mixture
from rfmlens.llm.near_texts import _meetings, keep_one_per_component, near_texts
from rfmlens.llm.near_vectors import near_vectors
from rfmlens.llm.page_text import main_text, with_main_text
from rfmlens.llm.personal_data import with_personal_data
from rfmlens.llm.piece_codec import with_pieces
from rfmlens.llm.quality import fit_quality, with_quality
from rfmlens.llm.repeated_passages import merge_runs, without_repeats
from rfmlens.llm.token_counts import TokenCounter, with_token_count

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
LIBRARY = sentencepiece.SentencePieceProcessor(model_file=MODEL)


def words(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice("alpha beta gamma delta omega sigma kappa lambda theta".split()) + str(rng.randint(0, 30)) for _ in range(n))


# Made-up documents: copies, near copies, a repeated row, a null text, a null id and a long text.
LONG = words(1, 9000)
ROWS = [
    (1, words(2, 80)), (2, words(2, 80) + " tail"), (3, words(2, 80).replace(" ", "  ")), (4, words(3, 40)), (4, words(3, 40)), (5, None), (6, ""),
    (7, " \t\n"), (8, "two words"), (9, "TWO words"), (None, words(4, 30)), (10, LONG), (11, LONG[:40000] + " x " + LONG[40000:]), (12, "é中😀 ▁ a\x00b"), (13, words(5, 30) + words(2, 40)),
]


@pytest.fixture(scope="module")
def docs(spark):
    # `score`, `node` and `row` clash with names that the operators use inside
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in ROWS], "doc_id long, text string, score string, node int, row string")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def rows_of(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def joined(n, links):
    """Smallest index reachable from each of n nodes."""
    of = list(range(n))
    for _ in range(n):
        for a, b in links:
            of[a] = of[b] = min(of[a], of[b])
    return of


def test_piece_ids_and_text_match_the_library(docs, nothing):
    got = rows_of(with_pieces(docs, MODEL), "doc_id", F.array_join("token_ids", ","), "decoded_text")
    encoded = [(i, LIBRARY.encode(t or "")) for i, t in ROWS]
    assert got == Counter((i, ",".join(map(str, ids)), LIBRARY.decode(ids) if ids else "") for i, ids in encoded)
    assert with_pieces(nothing, MODEL).count() == 0


def test_token_counts_match_the_library(docs, nothing):
    got = rows_of(with_token_count(docs, MODEL, window=500, overlap=20), "doc_id", "n_tokens")
    assert got == Counter((i, len(LIBRARY.encode(t or ""))) for i, t in ROWS)
    assert with_token_count(nothing, MODEL).count() == 0


def test_spliced_counts_of_random_texts():
    rng = random.Random(5)
    parts = ["a", " ", "  ", "▁", "é", "the", "\n", "0", "xxxxx", "ing", "<s>", "😀", "\x00", " " * 18, " and"]
    with open(MODEL, "rb") as f:
        counter = TokenCounter(f.read(), window=8, overlap=3)
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 24))) for _ in range(3000)]
    assert counter.count_all(texts) == [len(LIBRARY.encode(t)) for t in texts]


def squeezed(text):
    return re.sub(r"[ \t-\r]", "", text or "")


def test_exact_groups(docs, nothing):
    members = {}
    for i, t in ROWS:
        members.setdefault(squeezed(t), []).append((-len(t or ""), i is None, i or 0, i))
    want = Counter()
    for i, t in ROWS:
        group = members[squeezed(t)]
        want[(i, min(group)[3], len(group), i == min(group)[3], hashlib.sha256(squeezed(t).encode()).hexdigest())] += 1
    assert rows_of(exact_groups(docs), "*") == want
    # a family with clashing identifiers is recognised and the next one used
    weak = lambda seed: (lambda c: F.struct(F.length(c).alias("a"), F.lit(0).alias("b"))) if seed == 0 else chunk_identifier(seed)
    assert rows_of(exact_groups(docs, families=weak), "*") == want
    assert exact_groups(nothing).count() == 0
    kept = keep_one_per_text(docs)
    assert kept.columns == docs.columns and kept.count() == len(members)


def test_personal_data(spark, nothing):
    # made-up personal data
    text = "é mail a.b@c.de_f@g.hi, 1.2.3.4 999.1.1.1 call +1 (555) 010-0000 card 4111 1111 1111 1111, 4111 1111 1111 1112 IBAN GB82 WEST 1234 5698 7654 32"
    df = with_personal_data(spark.createDataFrame([(1, text), (2, None), (3, "a" * 200000 + "1." * 5000)], "doc_id long, text string"))
    found = {r["doc_id"]: [(s["kind"], text[s["start"] : s["end"]]) for s in r["personal_data"]] for r in df.collect()}
    assert found[1] == [
        ("email", "a.b@c.de"), ("email", "_f@g.hi"), ("ip", "1.2.3.4"), ("phone", "+1 (555) 010-0000"),
        ("card", "4111 1111 1111 1111"), ("iban", "GB82 WEST 1234 5698 7654 32"),
    ]
    assert found[2] == [] and not [k for k, _ in found[3] if k in ("email", "card", "phone")]
    assert with_personal_data(nothing).count() == 0


def test_account_number_before_a_capital_word(spark):
    # made-up account numbers with valid check digits
    numbers = ["BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "ES91 2100 0418 4502 0005 1332", "DE89 3704 0044 0532 0130 00"]
    text = ", ".join(f"{n} BIC" for n in numbers)
    spans = with_personal_data(spark.createDataFrame([(text,)], "text string")).first()["personal_data"]
    assert [text[s["start"] : s["end"]] for s in spans if s["kind"] == "iban"] == numbers


def test_repeated_passages(docs, nothing):
    last = 1 << 62
    first, want = {}, Counter()
    for i, t in sorted(ROWS, key=lambda r: last if r[0] is None else r[0]):
        data = (t or "").encode()
        for k in range(len(data) - 49):
            first.setdefault(data[k : k + 50], last if i is None else i)
    for i, t in ROWS:
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 49):
            if first[data[k : k + 50]] < (last if i is None else i):
                gone[k : k + 50] = True
        want[(i, int(gone.sum()), bytes(np.frombuffer(data, np.uint8)[~gone]))] += 1
    got = without_repeats(docs, part_bytes=20_000)
    assert Counter((r["doc_id"], r["n_removed"], bytes(r["kept_bytes"])) for r in got.collect()) == want
    assert without_repeats(nothing).count() == 0


def test_merging_runs_gives_sorted_rows_and_shared_prefixes():
    rng = random.Random(2)
    runs = [sorted(bytes(rng.choice(b"ab") for _ in range(6)) for _ in range(rng.randint(0, 40))) for _ in range(5)]
    shared = lambda a, b: next((k for k in range(6) if a[k] != b[k]), 6)
    order, prefixes = merge_runs([(r, [0, *map(shared, r, r[1:])]) for r in runs])
    merged = [runs[r][k] for r, k in order]
    assert merged == sorted(x for r in runs for x in r)
    assert prefixes[1:] == list(map(shared, merged, merged[1:]))


def test_main_text(spark):
    page = (
        "<body><header>Site</header><nav><a href=x>Home</a></nav><!-- <p>no --><article><h1>A &amp; B</h1><p>First,  long\nparagraph.<p>Second<br>line."
        "<div class='user-comments'><p>Nice post!</p></div></article><aside>More</aside><footer>c</footer><script>var a='<p>x';</script>"
    )
    assert main_text(page) == "A & B\nFirst, long paragraph.\nSecond line."
    df = with_main_text(spark.createDataFrame([(1, page), (2, None), (3, "<p " * 50000)], "page_id long, html string"))
    assert [r["text"] for r in df.orderBy("page_id").collect()] == [main_text(page), "", ""]


# Made-up parts of a page: an article's text, teaser cards and a sidebar.
STORY = [f"Paragraph {k} of the story, which goes on for a while, as stories do, and ends here at last." for k in range(12)]
BODY = "<h1>Title</h1>" + "".join(f"<p>{p}</p>" for p in STORY)
CARDS = "<section>" + "<article><h3>Card</h3><p>Read this too.</p></article>" * 4 + "</section>"
SIDEBAR = "<div class='sidebar'><p>Buy now, it is cheap.</p></div>"


@pytest.mark.parametrize("page", [
    f"<div>{BODY}</div>{CARDS}",
    f"<main><div>{BODY}</div>{CARDS}</main>",
    f"<div class='layout with-sidebar'><div>{BODY}</div>{SIDEBAR}</div>",
    f"<div class='layout with-sidebar'><article>{BODY}</article>{SIDEBAR}</div>",
    f"<div class='layout with-sidebar'><div>{BODY}</div></div>{CARDS}",
    f"<form><div>{BODY}</div>{SIDEBAR}</form>",
    f"<div>{BODY}</div>{SIDEBAR}<footer>Imprint, terms.</footer>",
    f"<article>{BODY}</article><div class='comments'>" + "<p>I like this story, really.</p>" * 200 + "</div>",
])
def test_main_text_where_tags_and_names_mislead(page):
    assert main_text(f"<body><nav><a href=x>Home</a></nav>{page}") == "\n".join(["Title", *STORY])


LONG_VALUE = '{"a": "<b>x</b> > y"} ' * 1000


@pytest.mark.parametrize("page", [
    f"<nav data-x='{LONG_VALUE}'><a href=x>Home</a></nav><article>{BODY}</article>",
    f"<script data-x='{LONG_VALUE}'>let a = 1 > 2;</script><article>{BODY}</article>",
    f"<article><div data-x='{LONG_VALUE}'>{BODY}</div></article>",
    f"<article title=don't>{BODY}</article><p hidden=it's></p>",
])
def test_main_text_with_long_attributes(page):
    assert main_text(f"<body>{page}</body>") == "\n".join(["Title", *STORY])


def test_main_text_after_a_quote_that_never_closes():
    started, rest = time.process_time(), "<p>One more sentence, and then another one.</p>" * 50_000
    assert main_text(f"<article><p id=\"x>{STORY[0]}</p>{rest}</article>").count("\n") == 50_000
    assert time.process_time() - started < 60  # the time grows with the page, not with its square


def test_near_texts(docs, nothing):
    def shingles(text):
        w = (text or "").encode().lower().split()
        return set(zip(w, w[1:], w[2:])) if len(w) > 2 else {tuple(w)} if w else set()

    sets = [shingles(t) for _, t in ROWS]
    alike = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])]
    of = joined(len(ROWS), alike)
    least = {c: min((i for (i, _), o in zip(ROWS, of) if o == c and i is not None), default=None) for c in of}
    links = Counter(k for pair in alike for k in pair)
    want = Counter((i, len(s), least[c], links[k]) for k, ((i, _), s, c) in enumerate(zip(ROWS, sets, of)))
    assert rows_of(near_texts(docs, tile_rows=2), "*") == want
    assert near_texts(nothing).count() == 0
    assert keep_one_per_component(docs).columns == docs.columns


@pytest.mark.parametrize("count, edits", [(300, 6), (300, 14)])
def test_near_texts_in_large_groups(spark, count, edits):
    """Made-up copies of two texts with some words changed, so that many pairs lie on either side of the threshold."""
    rng, rows = random.Random(edits), []
    for k in range(count):
        text = words(90 + k % 2, 200).split()
        for _ in range(rng.randint(0, edits)):
            text[rng.randrange(len(text))] = f"w{rng.randrange(40)}"
        rows.append((k, " ".join(text)))
    sets = [set(zip(w, w[1:], w[2:])) for w in (t.split() for _, t in rows)]
    alike = [(a, b) for a in range(count) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])]
    links = Counter(k for pair in alike for k in pair)
    want = Counter((k, c, links[k]) for k, c in enumerate(joined(count, alike)))
    assert rows_of(near_texts(spark.createDataFrame(rows, "doc_id long, text string"), tile_rows=32), "doc_id", "component_id", "n_links") == want


def test_unlike_texts_of_few_words_are_hardly_compared(spark):
    """Made-up texts of 60 words: their shingles recur, but no two texts are similar."""
    rng = random.Random(8)
    rows = [(k, " ".join(f"w{rng.randrange(60)}" for _ in range(100))) for k in range(2000)]
    compared = []

    def meetings(*args):
        found = _meetings(*args)
        compared.append(found.groupBy("low", "high").count().selectExpr("sum(count * (count - 1) / 2)").first()[0] or 0)
        return found

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("rfmlens.llm.near_texts._meetings", meetings)
        found = near_texts(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("n_links > 0 or component_id <> doc_id").isEmpty()
    assert compared[0] < 2000 * 1999 / 2 / 20


def test_near_vectors(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((300, 16))
    base[100:200] = base[:100] + rng.normal(0, 0.08, (100, 16))
    base[200:230] = base[0] * 3
    values = [v.tolist() for v in base] + [None, [0.0] * 16, [float("nan")] * 16, []]
    unit = np.vstack([base / np.linalg.norm(base, axis=1)[:, None], np.zeros((4, 16))])
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    of = joined(len(values), np.argwhere(near).tolist())
    df = spark.createDataFrame(list(enumerate(values)), "vec_id long, embedding array<double>")
    want = Counter((i, int(near[i].sum()), of[i], of[i] == i) for i in range(len(values)))
    assert rows_of(near_vectors(df, cell_rows=40, tile_rows=16), "*") == want
    assert near_vectors(df.where("false")).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(50, i) for i in range(51, 70)] + [(80, 80)]
    got = {r["node"]: r["component"] for r in component_of(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(31)}, **{i: 50 for i in range(50, 70)}}


def test_quality_on_held_out_labels(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = with_quality(docs, fit_quality(docs, labels.where(~held))).join(labels.where(held), "doc_id")
    right, total = scored.agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("quality")).cast("int")), F.count("*")).first()
    assert total > 1000 and right > 0.97


def test_quality_without_labels_rejects_nothing(docs):
    labels = docs.select("doc_id", F.lit(None).cast("int").alias("quality"))
    assert with_quality(docs, fit_quality(docs, labels)).where("score < 0.5").count() == 0


def test_mixture_reaches_its_targets(spark):
    rows = [(i, "word " * 20, "abc"[i % 7 % 3], "xy"[i % 5 % 2], None if i % 3 else "t") for i in range(4000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, topic string")
    wanted = {"a": 0.2, "b": 0.3, "c": 0.5}
    targets = {"source": spark.createDataFrame(list(wanted.items()), "source string, target double"), "lang": spark.createDataFrame([("x", 0.5), ("y", 0.5)], "lang string, target double")}
    mixed = with_mixture(df, targets).agg(*[F.sum(F.when(F.col("source") == s, F.col("tokens") * F.col("probability"))).alias(s) for s in wanted], F.max("probability").alias("top")).first()
    total = sum(mixed[s] for s in wanted)
    assert all(abs(mixed[s] / total - share) < 0.005 for s, share in wanted.items()) and abs(mixed["top"] - 1) < 1e-9
    assert with_mixture(df.where("false")).count() == 0


def test_mixture_replaces_columns_of_its_own_names(spark):
    rows = [(k, "some text", "en", "web", "prose", "x", "y", "z") for k in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, topic string, probability string, sampled string, tokens string")
    mixed = with_mixture(docs)
    assert sorted(mixed.columns) == sorted(docs.columns)
    assert {(r["probability"], r["sampled"]) for r in mixed.collect()} == {(1.0, True)}


def test_mixture_with_copies_moves_shares_and_keeps_every_document(spark):
    rows = [(i, "word " * 20, "rare" if i % 10 == 0 else "common", "x", "t") for i in range(4000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, topic string")
    mixed = with_mixture(df, copies="copies")
    assert mixed.where("copies >= 1").count() == 4000
    tokens = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(F.sum(F.col("tokens") * F.col("copies")).alias("n")).collect()}
    wanted = 0.1**0.7 / (0.1**0.7 + 0.9**0.7)  # 0.177, from a share of 0.1
    assert abs(tokens["rare"] / sum(tokens.values()) - wanted) < 0.01
    none = {"source": spark.createDataFrame([("common", 1.0)], "source string, target double")}
    assert with_mixture(df, none, copies="copies").groupBy("source").agg(F.max("copies").alias("n")).where("n = 0").first()["source"] == "rare"


def test_rare_values_do_not_thin_out_the_mixture(spark):
    rows = [(i, "word " * 2000 if i >= 200 else "word", "ab"[i % 2] if i >= 200 else f"rare {i}", "x", "t") for i in range(2200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, topic string")
    assert with_mixture(df).agg(F.min("probability")).first()[0] > 0.99
    # one stray document with a target far above its tokens
    targets = {"source": spark.createDataFrame([("a", 0.4995), ("b", 0.4995), ("rare 0", 0.001)], "source string, target double")}
    assert with_mixture(df.where("doc_id = 0 or doc_id >= 200"), targets).agg(F.min("probability")).first()[0] > 0.99
