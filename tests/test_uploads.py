import datetime
import hashlib
import re
import unicodedata

import pandas as pd

from quarry.plans import uploads as up
from quarry.sources import filestore, snapshots
from quarry.sources import folder as file_folder

ALLOWED = {"txt", "json", "png", "jpg", "jpeg", "pdf"}


def py_safe(name):
    if name is None:
        return None
    s = unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode("ascii")
    s = s.replace("/", " ").replace("\\", " ")
    s = "_".join(s.split())
    s = re.sub(r"[^A-Za-z0-9_.\-]", "", s)
    return s.strip("._")


def py_ext(name):
    if name is None or "." not in name:
        return None
    return name.rsplit(".", 1)[1].lower()


def py_reason(r):
    if r.content_length > 16_000_000:
        return "too_large"
    if r.content is None:
        return "no_file"
    safe = py_safe(r.file_name)
    if r.file_name is None or r.file_name == "" or safe == "":
        return "empty_name"
    if py_ext(r.file_name) not in ALLOWED or py_ext(safe) not in ALLOWED:
        return "bad_extension"
    return None


def _raw(table_dir):
    df = pd.read_parquet(f"{table_dir}/uploads.parquet")
    return [r for r in df.astype(object).where(df.notna(), None).itertuples(index=False)]


def test_validate_uploads_follows_rules(spark, table_dir):
    got = {r.upload_id: r for r in up.validate_uploads(spark, table_dir).collect()}
    raw = _raw(table_dir)
    assert len(got) == len(raw)
    for r in raw:
        g = got[r.upload_id]
        want = py_reason(r)
        assert g.reject_reason == want, (r.file_name, g.reject_reason, want)
        assert g.accepted == (want is None)
        assert g.safe_name == py_safe(r.file_name)


def test_sanitize_upload_names(spark, table_dir):
    got = {r.upload_id: r for r in up.sanitize_upload_names(spark, table_dir).collect()}
    for r in _raw(table_dir):
        g = got[r.upload_id]
        assert (g.file_name, g.safe_name, g.extension) == (r.file_name, py_safe(r.file_name), py_ext(r.file_name))


def _py_store(table_dir):
    best = {}
    for r in _raw(table_dir):
        if py_reason(r) is not None:
            continue
        name = py_safe(r.file_name)
        key = (pd.Timestamp(r.received_at), r.upload_id)
        if name not in best or key > best[name][0]:
            best[name] = (key, r)
    return {n: r for n, (_, r) in best.items()}


def test_ingest_list_fetch_match_rules(spark, table_dir, tmp_path):
    store = _py_store(table_dir)
    got = {r.name: r for r in up.ingest_uploads(spark, table_dir, str(tmp_path / "a")).collect()}
    assert set(got) == set(store)
    for name, r in store.items():
        assert got[name].upload_id == r.upload_id
        assert bytes(got[name].content) == bytes(r.content)
        assert got[name].size == len(r.content)
    folder = str(tmp_path / "a" / "store")
    listed = up.list_stored_files(spark, table_dir, folder).collect()
    assert {r.name: r.size for r in listed} == {n: len(r.content) for n, r in store.items()}
    assert all(r.files == len(store) for r in listed)
    fetched = {r.requested: r for r in up.fetch_stored_files(spark, table_dir, folder).collect()}
    requested = {r.file_name for r in _raw(table_dir) if r.file_name is not None}
    assert set(fetched) == requested
    for name in requested:
        f = fetched[name]
        safe = py_safe(name)
        assert f.name == safe
        assert f.found == (safe in store)
        if f.found:
            assert bytes(f.content) == bytes(store[safe].content)
        else:
            assert f.size is None and f.content is None
    served = up.serve_existing_store(spark, table_dir, folder).collect()
    assert {(r.requested, r.upload_id) for r in served} == {
        (n, store[py_safe(n)].upload_id if py_safe(n) in store else None) for n in requested
    }
    assert all(r.files == len(store) for r in served)
    assert snapshots.versions(spark, f"{folder}/index") == [0]  # serving ingests nothing


def test_stored_file_versions(spark, table_dir):
    expected, past = {}, {}
    accepted = [r for r in _raw(table_dir) if py_reason(r) is None]
    for r in sorted(accepted, key=lambda r: (r.received_at, r.upload_id)):
        versions = past.setdefault(py_safe(r.file_name), [])
        if versions:
            expected[versions[-1].upload_id][1] = r.received_at
        changed = not versions or bytes(versions[-1].content) != bytes(r.content)
        versions.append(r)
        expected[r.upload_id] = [len(versions), None, changed]
    got = up.stored_file_versions(spark, table_dir).collect()
    assert {r.upload_id: [r.version, r.replaced_at, r.changed] for r in got} == expected


def test_latest_upload_of_a_name_wins_and_reruns_change_nothing(spark, tmp_path):
    t0 = datetime.datetime(2026, 3, 1, 12, 0)
    # made-up uploads for the test, including path tricks and bad names on purpose
    rows = [
        (1, t0, "../a b.txt", 3, b"old"),
        (2, t0 + datetime.timedelta(hours=1), "a_b.txt", 3, b"new"),
        (3, t0, "a.tar.PDF", 1, b"x"),
        (4, t0, "txt", 1, b"x"),
        (5, t0, "a.exe", 1, b"x"),
        (6, t0, "", 1, b"x"),
        (7, t0, "big.pdf", 16_000_000, b""),
        (8, t0, "bigger.pdf", 16_000_001, None),
        (9, t0, "naïve café.pdf", 1, b"c"),
        (10, t0, None, 1, b"x"),
        (11, t0, "nofile.txt", 5, None),
    ]
    df = spark.createDataFrame(rows, up.UPLOADS_SCHEMA)
    checked = {r.upload_id: r for r in filestore.validate_files(df).collect()}
    assert checked[3].accepted and checked[7].accepted and checked[9].safe_name == "naive_cafe.pdf"
    assert [checked[i].reject_reason for i in (4, 5, 6, 8, 10, 11)] == [
        "bad_extension", "bad_extension", "empty_name", "too_large", "empty_name", "no_file",
    ]
    store, quarantine = str(tmp_path / "store"), str(tmp_path / "quarantine")
    v1 = filestore.ingest_files(spark, filestore.validate_files(df), store, quarantine)
    first = sorted(tuple(r) for r in filestore.read_store(spark, store).collect())
    v2 = filestore.ingest_files(spark, filestore.validate_files(df), store, quarantine)
    assert v2 == v1 + 1
    assert snapshots.versions(spark, f"{store}/index") == [v1, v2]
    assert sorted(tuple(r) for r in filestore.read_store(spark, store).collect()) == first
    stored = {r.name: bytes(r.content) for r in filestore.read_store(spark, store).collect()}
    assert stored["a_b.txt"] == b"new"
    assert set(stored) == {"a_b.txt", "a.tar.PDF", "big.pdf", "naive_cafe.pdf"}


def test_list_files_reads_a_folder(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(file_folder, "TASK_FILES", 2)
    folder = tmp_path / "files"
    (folder / "old").mkdir(parents=True)
    held = {"a.txt": b"hello", "b.json": b"{}", "_hidden.txt": b"seen", ".profile": b"", "empty.txt": b"", "naïve name": b"x" * 9}
    for name, content in held.items():
        (folder / name).write_bytes(content)
    (folder / "old" / "kept.txt").write_bytes(b"below")
    for path in (str(folder), folder.as_uri()):
        assert {r.name: r.size for r in filestore.list_files(spark, path).collect()} == {n: len(c) for n, c in held.items()}
        digests = {r.name: (r.size, r.sha256) for r in up.file_digests(spark, path).collect()}
        assert digests == {n: (len(c), hashlib.sha256(c).hexdigest()) for n, c in held.items()}
    assert filestore.list_files(spark, str(folder / "old")).first().path.endswith("old/kept.txt")
    (folder / "none").mkdir()
    assert filestore.list_files(spark, str(folder / "none")).count() == 0


def test_names_are_folded_once_for_all_checks(spark):
    # a made-up upload
    rows = spark.createDataFrame([(1, None, "a b.txt", 1, b"x")], up.UPLOADS_SCHEMA)
    rejected = filestore.validate_files(rows).where("NOT accepted")
    assert rejected._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert rejected.count() == 0
