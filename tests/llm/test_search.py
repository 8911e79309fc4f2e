import hashlib
import random
import tempfile

import pytest

from hostlens.llm import captures, leaks

from .conftest import made_up


def test_leaks_found_with_edits(spark, docs, no_docs):
    rng = random.Random(3)
    items = [(i, made_up(rng, 30)) for i in range(8)] + [(8, None), (9, "short"), (10, "ÉTÉ " + made_up(rng, 20))]
    edited = list(items[0][1])
    edited[50], edited[90] = "?", ""
    half = items[1][1][:70] + made_up(rng, 15)
    rows = [(0, "before " + items[2][1].upper() + " after"), (1, "".join(edited)), (2, half), (3, None), (4, ""),
            (5, f"{items[3][1]}\n{items[4][1]}"), (6, made_up(rng, 3000)), (7, "été " + items[10][1][4:])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    table = spark.createDataFrame(rows, "doc_id long, text string")
    for block_bytes in (1 << 20, 300):
        found = {(r.doc_id, r.item_id): r.edits for r in leaks.find_leaks(table, benchmark, block_bytes=block_bytes).collect()}
        assert found == {(0, 2): 0, (1, 0): 2, (5, 3): 0, (5, 4): 0, (7, 10): 0}
    left = leaks.drop_leaks(table, leaks.find_leaks(table, benchmark))
    assert {r.doc_id for r in left.collect()} == {2, 3, 4, 6}
    assert leaks.find_leaks(docs, benchmark.limit(0)).count() == leaks.find_leaks(no_docs, benchmark).count() == 0


def test_short_items_stand_between_word_boundaries(spark):
    items = [(0, "Rome"), (1, "42"), (2, "né à"), (3, "a\tb c"), (4, ""), (5, "ninebytes"), (6, "twenty characters ok")]
    rows = [(0, "in rome, 42"), (1, "romeo 421 x42"), (2, "NÉ À paris"), (3, "a b c"), (4, "xa b c"), (5, "so ninebytes"), (6, "ninebytess"),
            (7, "twenty characterz ok"), (8, "rome"), (9, "42\nrome 42"), (10, "ro"), (11, "me 4"), (12, "2")]
    frame = lambda rows, names: spark.createDataFrame(rows, names).coalesce(1)
    found = leaks.find_leaks(frame(rows, "doc_id long, text string"), frame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id): (r.edits, r.end_byte) for r in found.collect()} == {
        (0, 0): (0, 7), (0, 1): (0, 11), (2, 2): (0, 6), (3, 3): (0, 5), (5, 5): (0, 12), (7, 6): (1, 20), (8, 0): (0, 4), (9, 0): (0, 7), (9, 1): (0, 2)}
    assert leaks.drop_leaks(frame(rows, "doc_id long, text string"), found).count() == len(rows) - 1


def test_leaks_equal_edit_distances(spark):
    """Every item against every made-up text by plain dynamic programming: fewest edits to any part of the text."""
    rng = random.Random(8)
    items = [made_up(rng, rng.randrange(4, 12), letters="abcab cabc")[:rng.randrange(20, 60)] for _ in range(12)] + ["-" * 300]
    rows = []
    for k in range(80):
        text = list(rng.choice(items))
        for _ in range(rng.randrange(5)):
            at = rng.randrange(len(text))
            text[at] = rng.choice(["", "z", text[at] + "y"])
        rows.append((k, made_up(rng, 5) + " " + "".join(text) + " " + made_up(rng, 5)))
    rows.append((80, "-" * 50_000))

    def fewest(item, text):
        edits = [0] * (len(text) + 1)
        for i, x in enumerate(item, 1):
            new = [i]
            for j, y in enumerate(text, 1):
                new.append(min(edits[j - 1] + (x != y), edits[j] + 1, new[-1] + 1))
            edits = new
        return min(edits)

    found = leaks.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                             spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    expected = {(d, i): e for d, text in rows[:80] for i, item in enumerate(items) if (e := fewest(item, text)) <= int(0.05 * len(item))}
    assert {(r.doc_id, r.item_id): r.edits for r in found.collect()} == expected | {(80, 12): 0}
    assert len(expected) > 30


def test_archives_round_trip(spark):
    big, rng = "<p>é</p>" * 300, random.Random(2)
    pages = [(1, "http://a.example.com/x#top", big), (2, None, big), (3, "https://b.example.org:8443/?q=1 2", "small"),
             (4, "not a [url", "small"), (5, "", None), (6, "http://a.example.com/x", ""), (7, "http://a.example.com/x", big)]
    pages += [(i, f"http://h{i % 3}.example.com/{i}", made_up(rng, 50)) for i in range(8, 60)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(4)
    folder = tempfile.mkdtemp(prefix="captures-")
    rows = {r.page_id: r for r in captures.archive_pages(table, folder).collect()}
    assert len(rows) == len(pages)
    for page_id, _, html in pages:
        payload, r = (html or "").encode(), rows[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 7) if page_id in (1, 2) else ("response", None))
    assert captures.archive_pages(table.limit(0), folder).count() == 0


def test_lookup_leaves_out_what_the_index_lacks(spark):
    folder = tempfile.mkdtemp(prefix="captures-")
    rows = [(i, f"com,example)/{i % 7}", "f", i, 1) for i in range(50)]
    table = spark.createDataFrame(rows, captures.CAPTURES)
    shards = captures.write_index(table, folder, block_lines=4)
    asked = spark.createDataFrame([(9, "com,example)/2"), (9, "com,example)/3"), (77, ""), (48, "com,example)/6"), (1, "zz")], "page_id long, url_key string")
    assert {r.page_id for r in captures.find_captures(asked, shards, folder).collect()} == {9, 48}


@pytest.mark.parametrize("url, key", [("http://www.A.example.com:80/p?q#f", "com,example,a,www)/p?q"), ("https://x.org", "org,x)/"), (None, "")])
def test_url_keys(url, key):
    assert captures.url_key(url) == key
