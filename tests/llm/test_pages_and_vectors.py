"""Web archives and vector search, against direct computations over small invented rows."""

from __future__ import annotations

import gzip
import hashlib

from fxlake.llm import vector_search, web_archive
from fxlake.llm.components import components


def test_archives_read_back_as_written(spark, tmp_path):
    shared = "é<p>\r\n\r\nWARC/1.1\r\n" * 20
    html = {1: None, 2: "", 3: shared, 4: shared, 5: "short", 6: "short", 7: "x" * 300_000, 9: shared}
    pages = spark.createDataFrame([(i, f"https://site.example/{i}\r\nHost: x", h, "extra") for i, h in html.items()], "page_id long, url string, html string, record_type string")
    web_archive.write(pages, str(tmp_path / "archives"))
    rows = web_archive.captures(web_archive.read(spark, str(tmp_path / "archives"))).select("*", web_archive.page_of("capture").alias("page")).collect()
    assert len(rows) == len(html)
    for row in rows:
        text = (html[int(row.page)] or "").encode()
        again = int(row.page) in (4, 9)
        assert row.response.record_type == ("revisit" if again else "response")
        assert row.response.digest == "sha256:" + hashlib.sha256(text).hexdigest() and row.response.payload_bytes == len(text)
        assert bytes(row.response.block) == (b"" if again else text)
        assert row.metadata.concurrent_to == row.request.record_id == row.capture
        assert not again or row.response.refers_to == "<urn:capture:3:response>"


def test_pages_that_share_an_id_are_captures_of_their_own(spark, tmp_path):
    html = ["first", "second", "x" * 200, "x" * 200]
    pages = spark.createDataFrame([(3, "u", h) for h in html] + [(4, "u", "x" * 200)], "page_id long, url string, html string")
    web_archive.write(pages, str(tmp_path / "archives"))
    rows = web_archive.captures(web_archive.read(spark, str(tmp_path / "archives"))).select("*", web_archive.page_of("capture").alias("page")).collect()
    digests = [(3, h) for h in html] + [(4, "x" * 200)]
    assert sorted((int(r.page), r.response.digest) for r in rows) == sorted((i, "sha256:" + hashlib.sha256(h.encode()).hexdigest()) for i, h in digests)
    held = {r.response.record_id for r in rows if r.response.record_type == "response"}
    assert len(held) == 3 and all(r.response.refers_to in held for r in rows if r.response.record_type == "revisit")


def test_best_vectors_match_all_scores(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 16)
    vectors = {i: [((i * 37 + k * 11) % 23 - 11) / 64 for k in range(6)] for i in range(60)} | {60: [0.1] * 6, 61: [0.1] * 6}
    odd = [(100, None), (101, [None] * 6), (102, [float("nan")] * 6), (103, [float("inf")] * 6)]
    table = vector_search.whole_numbers(spark.createDataFrame([*vectors.items(), *odd], "vec_id long, e array<float>"), "e")
    whole = {r.vec_id: r.v for r in table.collect()}
    assert set(whole) == set(vectors)
    want = []
    for q in range(0, 62, 10):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:5])]
    got = vector_search.search(table.filter("vec_id % 10 = 0"), table)
    assert sorted(map(tuple, got.collect())) == want
    assert vector_search.search(table.filter("vec_id < 2"), table.filter("vec_id < 3")).count() == 4
    assert vector_search.search(table.limit(0), table.limit(0)).count() == 0


def test_repeated_vectors_count_once(spark):
    table = spark.createDataFrame([(i, [i, 1]) for i in range(12)], "vec_id long, v array<long>")
    once, twice = (vector_search.search(t.filter("vec_id < 3"), t).collect() for t in (table, table.union(table)))
    assert sorted(twice) == sorted(once) and len(once) == 15


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 200)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 140)}


def test_archives_with_one_gzip_member_per_record_are_read_whole(spark, tmp_path):
    # Made-up records, each compressed on its own.
    record = "WARC/1.1\r\nWARC-Type: metadata\r\nWARC-Record-ID: <urn:capture:{0}:metadata>\r\nContent-Length: 1\r\n\r\n{0}\r\n\r\n"
    (tmp_path / "members.warc.gz").write_bytes(b"".join(gzip.compress(record.format(i).encode()) for i in range(5)))
    assert sorted(bytes(r.block) for r in web_archive.read(spark, str(tmp_path)).collect()) == [b"0", b"1", b"2", b"3", b"4"]
