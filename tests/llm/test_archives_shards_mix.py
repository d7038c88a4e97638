import base64
import gzip
import hashlib

import pytest

from quarry.llm import mixing, sharding, warc

PAGES = "page_id long, url string, html string, digest string"


@pytest.mark.parametrize("least", [0, 5])
def test_archives_give_back_what_went_in(spark, tmp_path, least):
    within = "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"  # a page that quotes an archive
    rows = [(k, f"http://h/{k}", "é" * (k * 37), "clash") for k in range(40)]
    rows += [(50, None, None, None), (51, "u v\nw", "", None), (52, "q", within, None), (60, "a", "éé", None), (60, "a", "éé", None)]
    rows += [(61, "b", "éé", None), (None, "c", "éé", None), (None, "c", "alone", None)]
    pages = spark.createDataFrame(rows, PAGES)
    folder = str(tmp_path / "archives")
    warc.write_archives(pages, folder, range_bytes=8_000, file_bytes=1_200, least_revisit=least)
    found = warc.read_archives(spark, folder).collect()
    first = {}
    for page, _, html, _ in rows:
        if page is not None:
            first[html or ""] = min(page, first.get(html or "", page))
    expected = []
    for page, _, html, _ in rows:
        body = (html or "").encode()
        own = page is not None and first[html or ""] == page or len(body) < least or (html or "") not in first
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        expected.append((page, len(body), digest, None if own else first[html or ""], body if own else None))
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.refers_to, r.payload and bytes(r.payload)) for r in found]
    got = [(*x[:4], b"" if x[3] is None and x[4] is None else x[4]) for x in got]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert len(list((tmp_path / "archives").glob("*.warc.gz"))) > 4


def test_archives_are_the_same_however_rows_are_dealt(spark, tmp_path):
    pages = spark.range(300).selectExpr("id as page_id", "concat('u', id) as url", "repeat(sha1(string(id)), 20) as html")
    files = []
    for n in (1, 7):
        warc.write_archives(pages.repartition(n), str(tmp_path / str(n)), range_bytes=60_000, file_bytes=20_000)
        files.append({p.name: p.read_bytes() for p in (tmp_path / str(n)).glob("*.warc.gz")})
    assert files[0] == files[1] and max(map(len, files[0].values())) <= 20_000


def test_archives_of_no_pages(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], PAGES), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0


def test_shards_keep_their_limit(spark):
    rows = [(k, "x" * (k % 90), "clash") for k in range(500)] + [(None, None, None), (7, "", None), (1000, "y" * 5_000, None)]
    rows += [(3, "same" * 10, "clash")] * 200  # equal rows, that no hash bit can part
    df = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    found = sharding.hash_shards(df, most_bytes=1_000).toPandas()
    assert len(found) == len(rows)
    sizes = found.groupby("shard").bytes.agg(["sum", "count"])
    assert sizes[sizes["count"] > 1]["sum"].max() <= 1_000
    assert (found.groupby("shard").shard_bytes.first() == sizes["sum"]).all()
    plain = sorted(x for x in sizes.index if "." not in x)
    assert not any(b.startswith(a) for a, b in zip(plain, plain[1:]))
    assert sharding.hash_shards(df.limit(0)).count() == 0


def test_targets_stop_at_what_sources_have(spark):
    def targets(sizes):
        found = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, words long"), (5, 2, 1), 3)
        return {r.source: r.target for r in found.collect()}

    assert targets({"b": 100, "a": 10, None: 90}) == pytest.approx({"a": 30, "b": 340 / 3, None: 170 / 3})
    sizes = {f"s{k:03d}": k * k % 997 for k in range(400)}
    weight = {name: (5, 2, 1)[k % 3] for k, name in enumerate(sorted(sizes))}
    shares, full = {}, set()
    while True:  # share anew by weight until no source is above its limit
        rest = sum(sizes.values()) - sum(3 * sizes[x] for x in full)
        scale = sum(w for x, w in weight.items() if x not in full)
        shares = {x: 3 * sizes[x] if x in full else rest * w / scale for x, w in weight.items()}
        if not (above := {x for x in sizes if shares[x] > 3 * sizes[x]} - full):
            break
        full |= above
    assert targets(sizes) == pytest.approx(shares)


def test_mix_of_more_sources_than_a_flow_network_holds(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MOST_PATTERNS", 10)
    rows = [(k, "w " * (5 + k % 11), [f"site{k % 500}"]) for k in range(5_000)]
    rows += [(k, "w " * 9, ["a", "b"] if k % 2 else ["b"]) for k in range(9_000, 9_100)]
    mix = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source array<string>")).toPandas()
    assert len(mix) == len(rows) and mix.copies.between(0, 3).all()
    mix["taken"], mix["first"] = mix["size"] * mix.copies, mix.source.str[0]
    by = mix[~mix["first"].isin(["a", "b"])].groupby("first").agg({"taken": "sum", "target": "first"})
    assert len(by) == 500 and (by.taken - by.target).abs().max() <= 16
    assert mix.taken.sum() == pytest.approx(mix["size"].sum(), rel=0.02)


def test_flow_prefers_fresh_words():
    taken = mixing.routed({("a",): 100, ("a", "b"): 50, ("b",): 10}, {"a": 120, "b": 40}, 3)
    assert taken == {("a",): 100, ("a", "b"): 50, ("b",): 10}


def test_mix_meets_targets_whatever_the_order(spark):
    rows = [(k, "w " * (1 + k * 7919 % 300), "abc"[k % 3]) for k in range(600)] + [(900, None, None), (901, "one two", None), (902, "", "a")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(df).toPandas()
    assert mix.copies.between(0, 3).all() and len(mix) == len(rows)
    by = mix.assign(taken=mix["size"] * mix.copies).groupby("source").agg({"taken": "sum", "target": "first"})
    assert ((by.taken / by.target - 1).abs() < 0.01).all()
    again = mixing.mix_sources(df.repartition(5)).toPandas()
    assert dict(zip(mix.doc_id, mix.copies)) == dict(zip(again.doc_id, again.copies))
    assert mixing.mixed_documents(df).count() == mix.copies.sum()
    assert mixing.mix_sources(df.limit(0)).count() == 0


def test_archive_ranges_follow_the_records_wherever_ids_lie(spark, tmp_path):
    rows = [(None, f"http://h/{k}", "same text", None) for k in range(300)]  # a third has no id, and one payload
    rows += [(k, "u", f"{k} " * 50, None) for k in range(600)] + [(2**60, "far", "away", None)]
    pages = spark.createDataFrame(rows, PAGES).repartition(5)
    folder = tmp_path / "far"
    warc.write_archives(pages, str(folder), range_bytes=50_000)
    records = [gzip.decompress(p.read_bytes()).count(b"WARC-Record-ID") for p in sorted(folder.glob("*.warc.gz"))]
    assert sum(records) == len(rows) and len(records) > 10 and max(records) <= 72
    assert warc.read_archives(spark, str(folder)).count() == len(rows)
