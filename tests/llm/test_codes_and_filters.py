"""Vector codes, the filter audit and address rules against plain versions of them."""

import hashlib
import re
from itertools import permutations
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import compare
from raterlens.llm import address_rules, filter_audit, jobs, vector_codes

SQL = Path(jobs.__file__).with_name("sql")
VECTORS = "vec_id long, embedding array<float>, label int, code string, error string"


def plain_codes(table, parts, entries, rounds, scale):
    """Codebooks and codes, part by part, with Python's own integers."""
    rows = [[int(np.floor(float(x) * scale)) for x in row] for row in table]
    width = len(rows[0]) // parts
    cut = [[row[p * width:(p + 1) * width] for row in rows] for p in range(parts)]
    books, codes, errors = [], [], [0] * len(rows)
    for part in cut:
        book = [list(v) for v in part[:entries]]
        for step in range(rounds + 1):
            far = [[sum((a - b) ** 2 for a, b in zip(v, e)) for e in book] for v in part]
            own = [f.index(min(f)) for f in far]
            for entry in range(len(book) if step < rounds else 0):
                mine = [v for v, o in zip(part, own) if o == entry]
                if mine:
                    book[entry] = [sum(c) // len(mine) for c in zip(*mine)]
        books.append(book)
        codes.append(own)
        errors = [e + min(f) for e, f in zip(errors, far)]
    return books, [bytes(c) for c in zip(*codes)], errors


def test_codes_equal_a_plain_version(spark):
    rng = np.random.default_rng(3)
    table = rng.normal(size=(300, 8)).astype(np.float32)
    table[40:90] = table[40]
    table[7] *= 5000  # needs sums of 64 bits
    rows = [(i, v.tolist(), i % 3, "x", "y") for i, v in enumerate(table)]
    odd = [(-5, None, 1, "", ""), (-4, [None] * 8, 1, "", ""), (-3, [float("inf")] * 8, 1, "", ""), (-2, [float("nan")] * 8, 1, "", "")]
    vectors = spark.createDataFrame(rows[::-1] + odd, VECTORS).repartition(5)
    books = vector_codes.fit_codebooks(vectors, parts=4, entries=16, rounds=4, scale=1024)
    found = {r["vec_id"]: r for r in vector_codes.encode_vectors(vectors, books).collect()}
    expected, codes, errors = plain_codes(table, 4, 16, 4, 1024)
    assert books.tolist() == expected
    assert [(bytes(found[i]["code"]), found[i]["error"]) for i in range(300)] == list(zip(codes, errors))
    assert len(found) == 300


def test_few_vectors_and_none(spark):
    few = spark.createDataFrame([(1, [0.5, -0.25], None, "", ""), (1, [0.5, -0.25], None, "", ""), (None, [1.0], 2, "", "")], VECTORS)
    books = vector_codes.fit_codebooks(few, parts=2)
    rows = vector_codes.encode_vectors(few, books).collect()
    assert [r["error"] for r in rows] == [0, 0, 0]
    assert sorted(bytes(r["code"]) for r in rows) == [b"\0\0", b"\0\0", b"\2\2"]
    none = few.limit(0)
    assert vector_codes.encode_vectors(none, vector_codes.fit_codebooks(none)).count() == 0


def test_vector_codes_job(spark, data_dir):
    result = jobs.vector_codes(spark, str(data_dir / "odd")).collect()
    stored = spark.read.parquet(str(data_dir / "odd" / "embeddings.parquet")).orderBy("vec_id", "embedding").collect()
    kept = [r for r in stored if r["embedding"] is not None and all(x is not None and np.isfinite(x) for x in r["embedding"])]
    books, codes, errors = plain_codes([r["embedding"] for r in kept], 4, 256, 4, 1024)
    of_label = {}
    for row, error in zip(kept, errors):
        of_label[row["label"]] = of_label.get(row["label"], 0) + error
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    expected = [(r["vec_id"], c.hex(), e, of_label[r["label"]], digest) for r, c, e in zip(kept, codes, errors)]
    assert sorted(map(tuple, result)) == sorted(expected)


DOCUMENTS = "doc_id long, text string, lang string, failed string, digest string, n long"


def test_audit_equals_applying_the_filters_in_turn(spark):
    long = " ".join(f"word{i}" for i in range(250))
    texts = [long, long, long + " #", "a " * 300, "", None, "ABC", "short", "short", "Ä A", long.upper(), "a\u00a0b " * 200]
    rows = [(i, t, ("en", "de", None, "")[i % 4], "x", "x", 1) for i, t in enumerate(texts)]
    rows += [rows[0], (None, long, "en", "x", "x", 1), (None, "alone", "en", "x", "x", 1)]
    labels = spark.createDataFrame([(0, 1, 0), (1, 1, 1), (2, None, 1), (3, 0, None), (1, 0, 0)], "doc_id long, quality int, toxic int")
    marked = filter_audit.mark_documents(spark.createDataFrame(rows, DOCUMENTS))
    result = {(r["part"], r["filter_order"], r["step"]): r for r in filter_audit.audit_orders(marked, labels).collect()}

    known = []
    for doc, text, lang, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        same = [r[0] for r in rows if (r[1] or "") == text and r[0] is not None]
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": bool(same) and (doc is None or min(same) < doc)}
        known.append((lang or "", {f for f in fails if fails[f]}, doc in (0, 1), doc in (1, 2)))
    shares = {}
    for part in ("en", "de", ""):
        for order in map("".join, permutations("ABCDE")):
            left = [d for d in known if d[0] == part]
            for step, name in enumerate(order, 1):
                removed = [d for d in left if name in d[1]]
                all_failing = [d for d in known if d[0] == part and name in d[1]]
                left = [d for d in left if name not in d[1]]
                row = result[part, order, step]
                assert (row["kept"], row["removed"], row["redundant"]) == (len(left), len(removed), len(all_failing) - len(removed))
                assert row["unique_fails"] == sum(d[1] == {name} for d in all_failing)
                assert (row["good_lost"], row["toxic_lost"]) == (sum(d[2] for d in removed), sum(d[3] for d in removed))
                shares[part, name] = shares.get((part, name), 0) + len(removed)
    assert all(r["shapley"] == shares[part, order[step - 1]] for (part, order, step), r in result.items())
    assert len(result) == 3 * 120 * 5


def test_audit_of_no_documents(spark):
    none = spark.createDataFrame([], DOCUMENTS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_orders(filter_audit.mark_documents(none), labels).count() == 0


def test_repeat_filter_never_clears_a_repeated_text(spark):
    """A small filter with many texts: it may keep unique ones, but must keep all repeated ones."""
    hashes = spark.range(60_000).select(F.xxhash64(F.greatest("id", F.lit(20_000))).alias("h"), "id").repartition(7)
    again, bits = filter_audit.repeat_filter(hashes.select("h"), 30_000)
    values = np.array([r["h"] for r in hashes.where("id >= 19990").orderBy("id").collect()])
    probes = filter_audit._probes(values, bits)
    kept = (again[probes >> 3] >> (7 - (probes & 7)) & 1).all(axis=0)
    assert kept[:11].all()
    assert kept[11:].mean() < 0.2


RULES = ["||net/", "||a.org/x", "^casino^", "ads*.gif", "||*.cdn.com/", "^Shop^sale", "/p?q", "*"]
ADDRESSES = [
    None, "", "no scheme", "http://", "http://net", "https://X.Net/", "http://subnet/", "http://a.org/xyz?u=http://b.net/", "ftp://b.a.org/x#y",
    "http://aa.org/x", "http://casino", "http://best-CASINO.com/", "http://casinos.com/a", "http://b.com/Casino", "http://c.com/ads/1/top.gif",
    "http://c.com/adsXgif", "http://img.cdn.com/a", "http://cdn.com/a", "http://shop.sale.com/", "http://s.com/SHOP/sales", "http://q.com/p?q",
    "http://é.net/ß", "http://a.org?/x", "http://u:p@h.net:80/\n/", "x://y://net/",
]


def fits(pattern, address):
    """Whether a pattern fits, letter by letter."""
    if pattern.startswith("||"):
        host = address.split("/")[0]
        starts = [0] + [i + 1 for i, c in enumerate(host) if c == "."]
        return any(matches(pattern[2:], address, i) for i in starts)
    return any(matches(pattern.lower(), address.lower(), i) for i in range(len(address) + 1))


def matches(pattern, address, at):
    if not pattern:
        return True
    if pattern[0] == "*":
        return any(matches(pattern[1:], address, i) for i in range(at, len(address) + 1))
    if pattern[0] == "^":
        end = at in (0, len(address)) and matches(pattern[1:], address, at)
        return end or (at < len(address) and not (address[at].isascii() and address[at].isalnum()) and matches(pattern[1:], address, at + 1))
    return at < len(address) and address[at] == pattern[0] and matches(pattern[1:], address, at + 1)


@pytest.mark.parametrize("pattern", RULES)
def test_indexed_rules_equal_trying_each_rule(spark, pattern):
    pages = spark.createDataFrame(
        [(i, a, "x", "y") for i, a in enumerate(ADDRESSES)] + [(None, None, "", ""), (5, ADDRESSES[5], "", "")],
        "page_id long, url string, token string, winner string")
    rules = spark.createDataFrame([(pattern, pattern, "block", 0), ("never", "^qqq^", "allow", 0)], "rule string, pattern string, verdict string, level int")
    result = address_rules.judge_addresses(pages, rules).collect()
    assert len(result) == len(ADDRESSES) + 2
    for row in result:
        assert (row["winner"] is not None) == fits(pattern, row["host"] + row["path"]), row


def test_higher_levels_then_longer_rules_win(spark):
    pages = spark.createDataFrame([(1, "http://casino.a.net/en/"), (2, "http://b.net/"), (3, "http://casino.com")], "page_id long, url string")
    rules = address_rules.site_rules(spark, {"net/": "block", "a.net/en/": "allow"}).union(address_rules.word_rules(spark))
    result = {r["page_id"]: r["winner"] for r in address_rules.judge_addresses(pages, rules).collect()}
    assert [(result[i]["rule"], result[i]["verdict"]) for i in (1, 2, 3)] == [("a.net/en/", "allow"), ("net/", "block"), ("casino", "block")]
    assert address_rules.judge_addresses(pages.limit(0), rules).count() == 0
    assert [r["winner"] for r in address_rules.judge_addresses(pages, rules.limit(0)).collect()] == [None] * 3


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_jobs_equal_their_reference_sql(spark, data_dir, monkeypatch, dataset):
    monkeypatch.setattr(compare, "TABLES", ("documents", "labels", "pages"))
    root = str(data_dir / dataset)
    compare.assert_same_rows(jobs.filter_interactions(spark, root), (SQL / "filter_interactions.sql").read_text(), root)
    verdicts = jobs.page_verdicts(spark, root).select("page_id", "host", "path", "rule")
    compare.assert_same_rows(verdicts, (SQL / "page_verdicts.sql").read_text(), root)
