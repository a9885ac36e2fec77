import hashlib

from marketlens.llm.web_archive import read_archive, write_archive

# Made-up pages: copies over and under the size from which copies become revisits, odd rows.
LONG, SHORT = "<p>é</p>" * 40, "<p>short</p>"
PAGES = [(5, "http://a/5", LONG), (3, "http://a/3", LONG), (9, "http://a/9\r\nWARC-Type: revisit", LONG),
         (1, "http://a/1", SHORT), (2, "http://a/2", SHORT), (4, None, None), (6, "http://a/6", ""),
         (None, "http://a/x", LONG), (None, "http://a/y", "only here" * 50), (7, "http://a/7", "seven" * 30),
         (7, "http://a/7", "seven" * 30), (7, "http://a/7", "another" * 30)]


def test_round_trip_of_every_page(spark, tmp_path):
    write_archive(spark.createDataFrame(PAGES, "page_id long, url string, html string"), f"{tmp_path}/a")
    got = read_archive(spark, f"{tmp_path}/a").collect()
    expected = []
    for page, _, html in PAGES:
        payload = (html or "").encode()
        first = min((p for p, _, h in PAGES if (h or "") == (html or "") and p is not None), default=None)
        revisit = len(payload) >= 100 and page is not None and page > first
        expected.append((page, "revisit" if revisit else "response", first if revisit else None,
                         hashlib.sha256(payload).hexdigest(), len(payload)))
    assert sorted(map(str, (tuple(r)[:5] for r in got))) == sorted(map(str, expected))
    for r in got:
        head, http, body = bytes(r.record).split(b"\r\n\r\n", 2)
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        assert fields["WARC-Type"] == r.record_type
        assert int(fields["Content-Length"]) == len(http) + 4 + len(body) - 4
        if r.record_type == "response":
            assert hashlib.sha256(body[:-4]).hexdigest() == r.payload_digest


def test_each_payload_is_stored_once(spark, tmp_path):
    pages = spark.createDataFrame([(i, "u", LONG) for i in range(30)], "page_id long, url string, html string")
    write_archive(pages.repartition(4), f"{tmp_path}/a")
    assert spark.read.parquet(f"{tmp_path}/a/payloads").count() == 1
    assert read_archive(spark, f"{tmp_path}/a").where("record_type = 'revisit' and refers_to = 0").count() == 29


def test_empty_table(spark, tmp_path):
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/a")
    assert read_archive(spark, f"{tmp_path}/a").count() == 0
